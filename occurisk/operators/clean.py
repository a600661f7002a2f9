"""Cleaning of raw job records: text trimming, tool imputation, domain
mapping and numeric parsing. All are narrow projections (no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurisk import schema as S
from occurisk.functions import numeric, text
from occurisk.functions.jsontext import computed_once

CHECKED = tuple(c for c, _, _ in S.RANGE_RULES)


def trim_text(df: DataFrame, cols: tuple[str, ...] = S.TEXT_COLUMNS) -> DataFrame:
    """Trim U+0020 spaces from the given text columns; case and other white
    space are kept, NULL stays NULL."""
    return df.withColumns({c: text.trim_spaces(c) for c in cols})


def impute_blank(df: DataFrame, col: str = S.TOOL_COLUMN, fill: str = S.UNKNOWN_TOOL) -> DataFrame:
    """Trim `col` and fill NULL or blank values with `fill`; never drops a row."""
    return df.withColumn(col, text.blank_to_default(col, fill))


def map_domain(df: DataFrame, role_col: str = "job_role",
               mapping: dict[str, tuple[str, ...]] | None = None,
               default: str = S.DEFAULT_DOMAIN, out: str = S.DOMAIN) -> DataFrame:
    """Add the business domain of each role title (see `text.domain_of`)."""
    return df.withColumn(out, text.domain_of(role_col, mapping, default))


def cast_measures(df: DataFrame, cols: tuple[str, ...] = S.MEASURE_COLUMNS) -> DataFrame:
    """Parse numeric text columns to doubles in place; bad text gives NULL."""
    return df.withColumns({c: numeric.parse_double(c) for c in cols})


def type_records(raw: DataFrame) -> DataFrame:
    """Clean, map and parse raw records into the typed layout shared by the
    curated and quarantine outputs: the raw columns in order with texts
    trimmed, tool imputed and measures as doubles, then `domain`. Columns not
    in the raw layout are passed through at the end.

    Validation filters on the range-checked measures, so those are parsed once
    for both the filter and the output; the others only for rows that pass."""
    missing = [c for c in S.RAW_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"raw job records lack required columns: {', '.join(missing)}")
    extras = [c for c in raw.columns if c not in S.RAW_COLUMNS and c != S.DOMAIN]
    projected = {c: text.trim_spaces(c) for c in S.TEXT_COLUMNS}
    projected[S.TOOL_COLUMN] = text.blank_to_default(S.TOOL_COLUMN)
    projected.update({c: F.col(f"_checked.{c}") if c in CHECKED else numeric.parse_double(c) for c in S.MEASURE_COLUMNS})
    checked = F.struct(*[numeric.parse_double(c).alias(c) for c in CHECKED])
    typed = computed_once(raw, _checked=checked).withColumns(projected).withColumn(S.DOMAIN, text.domain_of("job_role"))
    return typed.select(*S.QUARANTINE_COLUMNS, *extras)
