"""Strict reading of JSON bodies: model responses and stored advice files.
Text that is not one JSON value never raises; it is told apart as invalid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADVICE_KEY = "recommendations"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
RESPONSE_FIELDS = "content array<struct<text:variant>>, stop_reason variant, usage struct<input_tokens:variant, output_tokens:variant>"


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """`df` with these columns, each computed once for a row. The optimizer
    copies a plain column into every filter above it; it doesn't look through
    a generator, so a costly parse is put in one, as a list of one."""
    for name, column in columns.items():
        df = df.select("*", F.explode(F.array(column)).alias(name))
    return df


def with_json(df: DataFrame, text: str, fields: str, out: str) -> DataFrame:
    """Add `out`: the `fields` of the JSON object in column `text`, and
    `out`_valid: whether the text is one JSON value. `out` is NULL for invalid
    text, and has no fields if the value is not an object. Of repeated keys the
    last counts.

    The text is parsed as the first of two elements, the second being its own
    digest: whatever closes the list early or goes on after the value hides the
    digest or moves it."""
    digest = F.md5(F.col(text))
    whole = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_digest":"'), digest, F.lit('"}]')),
                        f"array<struct<{fields}, _digest string>>", STRICT)
    parsed = computed_once(df, _whole=whole)
    # A value that is not an object doesn't fit the fields; only such texts are read again.
    other = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "array<string>", STRICT)
    valid = (F.when(F.col("_whole").isNotNull(), (F.size("_whole") == 2) & F.get("_whole", F.lit(1))["_digest"].eqNullSafe(digest))
             .otherwise((F.size(other) == 2) & F.get(other, F.lit(1)).eqNullSafe(digest)))
    return computed_once(parsed, **{f"{out}_valid": F.coalesce(valid, F.lit(False))}).withColumn(
        out, F.when(F.col(f"{out}_valid"), F.get("_whole", F.lit(0)))).drop("_whole")


def string_of(value: Column) -> Column:
    """The string that a variant holds; NULL for values of other types."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def integer_of(value: Column) -> Column:
    """The whole number that a variant holds; NULL for values of other types."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def with_response(df: DataFrame, body: str = "body", out: str = "response") -> DataFrame:
    """Add the parsed model response `out`, `out`_valid and `out`_text, the text
    of the first content block or NULL."""
    read = with_json(df, body, RESPONSE_FIELDS, out)
    # Blocks that are not all objects don't fit; then the first one is read alone.
    blocks = F.from_json(F.col(body), "content array<string>", STRICT)["content"]
    alone = F.from_json(F.get(blocks, F.lit(0)), "text variant", STRICT)["text"]
    content = F.col(f"{out}.content")
    return read.withColumn(f"{out}_text", F.when(content.isNotNull(), string_of(F.get(content, F.lit(0))["text"]))
                           .when(F.col(f"{out}_valid"), string_of(alone)))


def with_advice_text(df: DataFrame, content: str = "content", out: str = "text") -> DataFrame:
    """Add the advice text of a stored advice file: the value of
    'recommendations', '' when the key is missing or null, NULL when the file
    is not valid JSON."""
    read = with_json(df, content, f"{ADVICE_KEY} string", "_advice")
    return read.withColumn(out, F.when(F.col("_advice_valid"), F.coalesce(F.col(f"_advice.{ADVICE_KEY}"), F.lit("")))).drop("_advice", "_advice_valid")
