"""Validation, the curated / quarantine split and data-quality metrics.

One nullable predicate (`rules.validity`) drives everything: curated rows are
those where it is TRUE; quarantine holds the rest. With `on_null="drop"` the
quarantine keeps only rows where it is FALSE, so rows whose validity is
unknown land in neither output (the behaviour of the original job)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occurisk import schema as S
from occurisk.functions import rules
from occurisk.operators.clean import type_records
from occurisk.operators.enrich import enrich_valid

VALID = "_valid"


def required_text(df: DataFrame, cols: tuple[str, ...] = S.TEXT_COLUMNS) -> DataFrame:
    """Add `text_ok`: every given text is non-NULL and non-empty."""
    return df.withColumn("text_ok", rules.text_ok(cols))


def within_ranges(df: DataFrame, checks: tuple = S.RANGE_RULES) -> DataFrame:
    """Add `ranges_ok` with three-valued logic over the inclusive checks."""
    return df.withColumn("ranges_ok", rules.ranges_ok(checks))


def quarantine_filter(validity: Column, on_null: str = "quarantine") -> Column:
    if on_null == "quarantine":
        return ~F.coalesce(validity, F.lit(False))
    if on_null == "drop":
        return ~validity
    raise ValueError(f"on_null must be 'quarantine' or 'drop', not {on_null!r}")


def valid_rows(typed: DataFrame) -> DataFrame:
    """Typed rows whose validity is TRUE."""
    return typed.filter(rules.validity())


def quarantine_rows(typed: DataFrame, on_null: str = "quarantine") -> DataFrame:
    """Typed rows whose validity is FALSE, or also NULL by default."""
    return typed.filter(quarantine_filter(rules.validity(), on_null))


def curate(raw: DataFrame, on_null: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Split raw records into (curated, quarantine). Both are lazy and share
    one typed projection; each row lands in exactly one of them unless
    `on_null="drop"`."""
    typed = type_records(raw)
    return enrich_valid(valid_rows(typed)), quarantine_rows(typed, on_null)


def metric_columns(validity: Column, tool: Column, on_null: str = "quarantine") -> list[Column]:
    """The four run counters as aggregate expressions over typed rows."""
    is_valid = F.coalesce(validity, F.lit(False))
    return [
        F.count(F.lit(1)).alias("rows_input"),
        F.count_if(is_valid).alias("rows_curated"),
        F.count_if(F.coalesce(quarantine_filter(validity, on_null), F.lit(False))).alias("rows_quarantine"),
        F.count_if(is_valid & (tool == F.lit(S.UNKNOWN_TOOL))).alias("unknown_ai_tool"),
    ]


def run_metrics(raw: DataFrame, on_null: str = "quarantine") -> DataFrame:
    """One row of counters for a curation run, computed in one scan with a
    partial (map-side) aggregation: rows_input, rows_curated,
    rows_quarantine and unknown_ai_tool (curated rows whose tool value is
    exactly 'Unknown')."""
    typed = type_records(raw)
    return typed.agg(*metric_columns(rules.validity(), F.col(S.TOOL_COLUMN), on_null))


def grade(ratio: Column, warning: float = S.WARNING_RATIO, critical: float = S.CRITICAL_RATIO) -> Column:
    """'critical' above `critical`, 'warning' above `warning`, else 'ok'
    (also for a NULL ratio)."""
    return (F.when(ratio > critical, F.lit("critical"))
            .when(ratio > warning, F.lit("warning"))
            .otherwise(F.lit("ok")))


def with_quality(metrics: DataFrame, warning: float = S.WARNING_RATIO,
                 critical: float = S.CRITICAL_RATIO) -> DataFrame:
    """Add quarantine_ratio (NULL for empty input) and status to counters."""
    ratio = F.try_divide(F.col("rows_quarantine").cast("double"), F.col("rows_input").cast("double"))
    ratio = F.when(F.col("rows_input") > 0, ratio)
    return metrics.withColumn("quarantine_ratio", ratio).withColumn(
        "status", grade(F.col("quarantine_ratio"), warning, critical))


def quality_status(metrics: DataFrame, warning: float = S.WARNING_RATIO,
                   critical: float = S.CRITICAL_RATIO) -> DataFrame:
    """Grade a run from its counters."""
    return with_quality(metrics, warning, critical).select(
        "rows_input", "rows_quarantine", "quarantine_ratio", "status")


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Quarantined rows counted per (rule, outcome); a row breaking several
    rules counts under each. Aggregated map-side before the shuffle."""
    typed = type_records(raw)
    rejected = quarantine_rows(typed)
    return (rejected
            .select(F.explode(rules.rule_outcomes()).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"), F.col("r.outcome").alias("outcome"))
            .agg(F.count(F.lit(1)).alias("rows")))


def quarantine_by_file(raw: DataFrame, warning: float = S.WARNING_RATIO,
                       critical: float = S.CRITICAL_RATIO) -> DataFrame:
    """Quarantine ratio and grade per landed file."""
    typed = type_records(raw)
    rejected = quarantine_filter(rules.validity())
    counts = typed.groupBy(S.SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows_input"),
        F.count_if(rejected).alias("rows_quarantine"))
    return with_quality(counts, warning, critical)


def quarantine_trend(raw: DataFrame) -> DataFrame:
    """Quarantine ratio per UTC landing day and feed, and its change since the
    feed's previous day with data. A feed is named by its files, up to their
    names' last '-'. The window runs over one row per feed and day."""
    feed = F.regexp_replace(F.substring_index(S.SOURCE_FILE, "/", -1), r"-[^-]*\z", "")
    day = F.date_from_unix_date(F.floor(F.unix_micros(S.LANDED_AT) / F.lit(86400 * 1000000)).cast("int"))
    counts = type_records(raw).groupBy(day.alias("landing_day"), feed.alias("feed")).agg(
        F.count(F.lit(1)).alias("rows_input"), F.count_if(quarantine_filter(rules.validity())).alias("rows_quarantine"))
    rated = counts.withColumn("quarantine_ratio", F.col("rows_quarantine") / F.col("rows_input"))
    before = F.lag("quarantine_ratio").over(Window.partitionBy("feed").orderBy("landing_day"))
    return rated.withColumn("ratio_change", F.col("quarantine_ratio") - before)
