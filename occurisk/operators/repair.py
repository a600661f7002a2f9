"""Second reading of numbers that curation can't parse for the way they are
written, such as '0,5', '$72000' or '64k'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occurisk import schema as S
from occurisk.functions import numeric, rules
from occurisk.functions.jsontext import computed_once
from occurisk.operators import quality
from occurisk.operators.clean import type_records

GROUPED = r"^[+-]?[1-9][0-9]{0,2}(,[0-9]{3})+(\.[0-9]+)?\z"


def reread_number(c: str | Column) -> Column:
    """The number in a text with a leading dollar sign, a trailing k for
    thousands, grouping commas or a decimal comma; NULL if it is none."""
    text = F.regexp_replace(F.btrim(c, F.lit(numeric.SPACES)), r"^\$", "")
    thousands = F.lower(F.right(text, F.lit(1))) == "k"
    digits = F.when(thousands, F.left(text, F.length(text) - 1)).otherwise(text)
    one_comma = (F.length(digits) - F.length(F.translate(digits, ",", "")) == 1) & ~digits.contains(".")
    plain = F.when(digits.rlike(GROUPED), F.translate(digits, ",", "")).when(one_comma, F.translate(digits, ",", ".")).otherwise(digits)
    return numeric.parse_double(plain) * F.when(thousands, 1000.0).otherwise(1.0)


def readable_numbers(raw: DataFrame) -> DataFrame:
    """Raw records in which measures of rejected rows that only the second
    reading understands are written plainly, named in `repaired` in code-point
    order. Other rows are unchanged, with an empty list; so is the result when
    it is read again."""
    kept = [c for c in raw.columns if c != "repaired"]
    typed = type_records(raw.select(*S.RAW_COLUMNS, F.struct(*kept).alias("_raw")))
    rejected = typed.select("_raw", quality.quarantine_filter(rules.validity()).alias("_rejected"))
    measures = sorted(S.MEASURE_COLUMNS)
    texts = F.array(*[F.col(f"_raw.{c}") for c in measures])
    reread = F.transform(texts, lambda x: F.when(F.col("_rejected") & numeric.parse_double(x).isNull(), reread_number(x)))
    rows = computed_once(rejected, _read=reread)
    read = {c: F.get("_read", F.lit(i)) for i, c in enumerate(measures)}
    names = F.array_compact(F.array(*[F.when(x.isNotNull(), F.lit(c)) for c, x in read.items()]))
    written = [F.coalesce(read[c].cast("string"), F.col(f"_raw.{c}")).alias(c) if c in read else F.col(f"_raw.{c}") for c in kept]
    return rows.select(*written, names.alias("repaired"))


def recovered_rows(raw: DataFrame) -> DataFrame:
    """Curated rows of the rejected records that pass with repaired numbers."""
    return quality.curate(readable_numbers(raw).filter(F.size("repaired") > 0))[0]
