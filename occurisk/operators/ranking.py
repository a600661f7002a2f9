"""Extreme rows by automation risk: the records fed to an advice prompt.

Rows are ranked by `automation_risk_pct`, ties broken by `record_id` and
then `landed_at` (both ascending), so the pick does not depend on file order
or partitioning. Identical repeated rows are separate candidates.

Globally this is a distributed top-k (`orderBy().limit()`, executed as
TakeOrderedAndProject). Per group it is `row_number() <= k` over a window
partitioned by the group, which Spark plans with a partial WindowGroupLimit
before the shuffle, so each task sends at most k rows per group even when
one group holds most of the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occurisk import schema as S

TIEBREAK = (S.RECORD_ID, S.LANDED_AT)


def risk_order(side: str, by: str = S.RISK_PCT, tiebreak: tuple[str, ...] = TIEBREAK) -> list[Column]:
    """Sort order of one side: 'high' puts the highest risk first, 'low'
    the lowest; NULL risk always ranks last."""
    primary = F.col(by).desc_nulls_last() if side == "high" else F.col(by).asc_nulls_last()
    return [primary] + [F.col(c).asc_nulls_last() for c in tiebreak]


def extreme_rows(curated: DataFrame, side: str, k: int = 6, by: str = S.RISK_PCT,
                 tiebreak: tuple[str, ...] = TIEBREAK) -> DataFrame:
    """The min(k, n) rows at one end of the risk scale, numbered 1..k."""
    order = risk_order(side, by, tiebreak)
    top = curated.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def highest_risk_rows(curated: DataFrame, k: int = 6) -> DataFrame:
    return extreme_rows(curated, "high", k)


def lowest_risk_rows(curated: DataFrame, k: int = 6) -> DataFrame:
    return extreme_rows(curated, "low", k)


def extreme_rows_by(curated: DataFrame, group: str, side: str, k: int = 6,
                    by: str = S.RISK_PCT, tiebreak: tuple[str, ...] = TIEBREAK) -> DataFrame:
    """Per value of `group`, the min(k, n) rows at one end, numbered 1..k."""
    w = Window.partitionBy(group).orderBy(*risk_order(side, by, tiebreak))
    return (curated.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def both_ends(rows: DataFrame, *groups: str, k: int = 6, by: str = S.RISK_PCT,
              tiebreak: tuple[str, ...] = TIEBREAK) -> DataFrame:
    """Per group, the k highest and the k lowest rows, tagged 'high' and 'low'
    in `side` and numbered from 1 in `rank`, in one pass over `rows`.

    Each row stands for both sides, with its value negated on the high one, so
    that one ascending order serves both."""
    sides = F.array(*[F.struct(F.lit(side).alias("side"), (F.col(by) * sign).alias("_value")) for side, sign in (("high", -1.0), ("low", 1.0))])
    order = [F.col("_value").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(*groups, "side").orderBy(*order)
    return (rows.select("*", F.inline(sides)).withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).drop("_value"))


def extremes_by_domain(curated: DataFrame, k: int = 6) -> DataFrame:
    """Both sides per domain, tagged 'high' and 'low'."""
    return both_ends(curated, S.DOMAIN, k=k).select(S.DOMAIN, "side", "rank", S.RECORD_ID, "job_role", S.RISK_PCT)
