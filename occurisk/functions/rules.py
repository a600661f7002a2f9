"""Validation predicates over typed job records, with three-valued logic.

`text_ok` is never NULL. `ranges_ok` is false when any range check fails,
NULL when none fails but a checked value is NULL, and true otherwise.
A row is valid only when both are true.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from occurisk import schema as S


def present(c: str) -> Column:
    """Non-NULL and non-empty text; never NULL."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def text_ok(cols: tuple[str, ...] = S.TEXT_COLUMNS) -> Column:
    return reduce(lambda a, b: a & b, [present(c) for c in cols])


def in_range(c: str, lo: float, hi: float) -> Column:
    """Inclusive range check: NaN fails, NULL is unknown."""
    return F.col(c).between(lo, hi)


def ranges_ok(rules: tuple[tuple[str, float, float], ...] = S.RANGE_RULES) -> Column:
    return reduce(lambda a, b: a & b, [in_range(c, lo, hi) for c, lo, hi in rules])


def validity(cols: tuple[str, ...] = S.TEXT_COLUMNS,
             rules: tuple[tuple[str, float, float], ...] = S.RANGE_RULES) -> Column:
    """Nullable validity of a typed row: TRUE, FALSE or NULL (unknown)."""
    return text_ok(cols) & ranges_ok(rules)


def rule_outcomes(cols: tuple[str, ...] = S.TEXT_COLUMNS,
                  rules: tuple[tuple[str, float, float], ...] = S.RANGE_RULES) -> Column:
    """Array of (rule, outcome) structs for every rule a row does not pass,
    with outcome 'fail' or 'unknown'."""
    entries = []
    for c in cols:
        entries.append(F.when(~present(c), F.struct(F.lit(c).alias("rule"),
                                                    F.lit("fail").alias("outcome"))))
    for c, lo, hi in rules:
        check = in_range(c, lo, hi)
        entries.append(
            F.when(check.isNull(), F.struct(F.lit(c).alias("rule"), F.lit("unknown").alias("outcome")))
            .when(~check, F.struct(F.lit(c).alias("rule"), F.lit("fail").alias("outcome"))))
    return F.filter(F.array(*entries), lambda e: e.isNotNull())
