"""Enrichment of valid records into curated rows, plus the small column
helpers used by reports on curated data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurisk import schema as S
from occurisk.functions import numeric


def scale_to_pct(df: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Add a percentage column per score: score x 100 rounded to 2 places."""
    names = S.PCT_COLUMNS if names is None else names
    return df.withColumns({out: numeric.to_pct(src) for src, out in names.items()})


def risk_band(df: DataFrame, score: str = "automation_risk_score",
              low_max: float = S.LOW_MAX, medium_max: float = S.MEDIUM_MAX,
              out: str = S.RISK_LEVEL) -> DataFrame:
    """Add Low / Medium / High from the unrounded score x 100."""
    return df.withColumn(out, numeric.band(score, low_max, medium_max))


def exposure_index(df: DataFrame,
                   factors: tuple[str, ...] = ("task_repetition_level", "physical_labor_level",
                                               "analytical_complexity"),
                   out: str = S.EXPOSURE_PCT) -> DataFrame:
    """Add the mean of the factor percentages, rounded once to 2 places."""
    return df.withColumn(out, numeric.mean_pct(*factors))


def truncate_to_int(df: DataFrame, cols: tuple[str, ...] = S.INT_COLUMNS) -> DataFrame:
    """Truncate measures toward zero into ints; NaN or out-of-range gives NULL."""
    return df.withColumns({c: numeric.truncate_int(c) for c in cols})


def enrich_valid(valid: DataFrame) -> DataFrame:
    """Turn typed valid rows into curated rows, in curated column order.
    Banding and percentages use the unrounded doubles; truncation comes last."""
    extras = [c for c in valid.columns if c not in S.QUARANTINE_COLUMNS]
    derived = {out: numeric.to_pct(src) for src, out in S.PCT_COLUMNS.items()}
    derived[S.RISK_LEVEL] = numeric.band("automation_risk_score")
    derived[S.EXPOSURE_PCT] = numeric.mean_pct(
        "task_repetition_level", "physical_labor_level", "analytical_complexity")
    enriched = valid.withColumns(derived)
    enriched = enriched.withColumns({c: numeric.truncate_int(c) for c in S.INT_COLUMNS})
    return enriched.select(*S.CURATED_COLUMNS, *extras)


def ensure_domain(df: DataFrame, source: str = "industry") -> DataFrame:
    """Older exports have no `domain` column: copy it from `source`. A frame
    that has the column is returned unchanged (NULLs are not filled)."""
    if S.DOMAIN in df.columns:
        return df
    return df.withColumn(S.DOMAIN, F.col(source))


def clip_lower(df: DataFrame, col: str, out: str, floor: float = 0.0) -> DataFrame:
    """Add `out`: `col` floored at `floor`, NULL and NaN kept."""
    return df.withColumn(out, numeric.floor_at(col, floor))


def format_label(df: DataFrame, col: str, out: str, kind: str = "pct") -> DataFrame:
    """Add a report label: 'pct' gives one decimal and '%', 'hours' a whole
    number and ' h'. Rounding is half to even."""
    label = numeric.pct_label(col) if kind == "pct" else numeric.whole_label(col)
    return df.withColumn(out, label)
