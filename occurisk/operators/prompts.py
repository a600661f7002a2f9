"""Advice prompts and model requests built from the extreme curated rows.

A prompt is made per group: one for all curated rows (group_key NULL) and one
per domain. Each embeds two plain-text blocks: the highest-risk rows and the
lowest-risk rows, one line per row in rank order. Blocks are assembled with
`collect_list` over at most k ranked rows per group and sorted inside the
array, so the text does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occurisk import schema as S
from occurisk.functions import numeric
from occurisk.operators import ranking

GROUP_KEY = "group_key"

# Default prompt. {high_block} and {low_block} are replaced verbatim by the
# two data blocks; everything else may be changed by the caller.
DEFAULT_TEMPLATE = """You are a workforce analyst. Using only the occupations listed in the data below, write short advice for a dashboard.

Answer in exactly three sections, with these headers:
Personnes exposées
Entreprises
Postes à préserver

Under each header write one line per role, in the form "role : advice". Use only the roles given below and do not invent any.
- Personnes exposées: why the role is exposed and which reconversion to consider.
- Entreprises: which task to automate, why, and which human part to keep.
- Postes à préserver: why the role should be preserved and how AI can support it.
Keep at most 5 lines per section and at most 25 words per line. No introduction, no summary, no tables and no markup characters.

Most exposed occupations:
{high_block}

Least exposed occupations:
{low_block}
"""


def value_text(df: DataFrame, c: str) -> Column:
    """Render one column value: text as is, numbers as shortest decimals,
    NULL or an absent column as ''."""
    if c not in df.columns:
        return F.lit("")
    dtype = df.schema[c].dataType
    if isinstance(dtype, T.StringType):
        return F.coalesce(F.col(c), F.lit(""))
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType,
                          T.DecimalType)):
        return numeric.number_text(c)
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def row_line(df: DataFrame, cols: tuple[str, ...]) -> Column:
    """'name: value' pairs joined by ' ; '."""
    parts = [F.concat(F.lit(f"{c}: "), value_text(df, c)) for c in cols]
    return F.concat_ws(" ; ", *parts)


def block_of(lines: Column) -> Column:
    """Join (rank, line) structs into one text block in rank order."""
    ordered = F.array_sort(lines)
    return F.array_join(F.transform(ordered, lambda x: x["line"]), "\n")


def ranked_lines(ranked: DataFrame, cols: tuple[str, ...], side: str, group: Column) -> DataFrame:
    return ranked.select(
        group.alias(GROUP_KEY), F.lit(side).alias("side"),
        F.struct(F.col("rank"), row_line(ranked, cols).alias("line")).alias("entry"))


def serialize_rows(high: DataFrame, low: DataFrame,
                   high_cols: tuple[str, ...] = S.HIGH_BLOCK_COLUMNS,
                   low_cols: tuple[str, ...] = S.LOW_BLOCK_COLUMNS) -> DataFrame:
    """One row with the two data blocks of ranked high and low rows."""
    lines = ranked_lines(high, high_cols, "high", F.lit(None).cast("string")).unionByName(
        ranked_lines(low, low_cols, "low", F.lit(None).cast("string")))
    return blocks(lines)


def blocks(lines: DataFrame, *groups: str) -> DataFrame:
    """Per group, the high and low blocks from tagged (rank, line) entries.
    Without groups there is always one row, with empty blocks if there are no
    entries. Each group holds at most 2k entries, so collecting them is bounded."""
    pick = lambda side: F.collect_list(F.when(F.col("side") == side, F.col("entry")))
    return lines.groupBy(*groups).agg(
        block_of(pick("high")).alias("high_block"),
        block_of(pick("low")).alias("low_block"))


def fill_template(template: str) -> Column:
    """Prompt text: the template with the two blocks substituted."""
    if "{high_block}" not in template or "{low_block}" not in template:
        raise ValueError("template must contain {high_block} and {low_block}")
    head, rest = template.split("{high_block}", 1)
    middle, tail = rest.split("{low_block}", 1)
    if "{high_block}" in tail or "{low_block}" in middle + tail:
        raise ValueError("each block placeholder must appear once, high before low")
    return F.concat(F.lit(head), F.col("high_block"), F.lit(middle), F.col("low_block"), F.lit(tail))


def build_prompts(curated: DataFrame, template: str = DEFAULT_TEMPLATE, k: int = 6,
                  by: str | None = S.DOMAIN) -> DataFrame:
    """One prompt for all curated rows (group_key NULL) and, when `by` is
    set, one per value of `by`."""
    if by is None:
        ranked = ranking.both_ends(curated, k=k).withColumn("_group", F.struct(F.lit(None).cast("string").alias(GROUP_KEY), "rank"))
    else:
        # The overall extremes are among those of the groups, so they are ranked
        # again from these few rows, and the curated rows are read once.
        ends = ranking.both_ends(curated, by, k=k)
        order = F.when(F.col("side") == "high", -F.col(S.RISK_PCT)).otherwise(F.col(S.RISK_PCT))
        w = Window.partitionBy("side").orderBy(order.asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ranking.TIEBREAK])
        places = F.array(F.struct(F.col(by).cast("string").alias(GROUP_KEY), "rank"),
                         F.struct(F.lit(None).cast("string").alias(GROUP_KEY), F.col("_overall").alias("rank")))
        ranked = ends.withColumn("_overall", F.row_number().over(w).cast("int")).withColumn("_group", F.explode(places))
        ranked = ranked.where(F.col("_group.rank") <= k)
    line = F.when(F.col("side") == "high", row_line(ranked, S.HIGH_BLOCK_COLUMNS)).otherwise(row_line(ranked, S.LOW_BLOCK_COLUMNS))
    lines = ranked.select(f"_group.{GROUP_KEY}", "side", F.struct(F.col("_group.rank"), line.alias("line")).alias("entry"))
    out = blocks(lines, GROUP_KEY)
    return out.select(GROUP_KEY, "high_block", "low_block", fill_template(template).alias("prompt"))


def build_requests(prompts: DataFrame, max_tokens: int = 900, temperature: float = 0.2,
                   extra: dict[str, str] | None = None) -> DataFrame:
    """Wrap each prompt as a JSON request body with one user message and the
    sampling settings; `extra` adds provider fields such as an API version."""
    fields = [F.lit(v).alias(k) for k, v in (extra or {}).items()]
    fields += [
        F.lit(max_tokens).alias("max_tokens"),
        F.lit(temperature).alias("temperature"),
        F.array(F.struct(F.lit("user").alias("role"), F.col("prompt").alias("content"))).alias("messages"),
    ]
    return prompts.select(GROUP_KEY, "prompt", F.to_json(F.struct(*fields)).alias("request"))
