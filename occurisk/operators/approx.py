"""Approximate and statistical summaries of curated rows.

Sketch-based aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna
style summaries for quantiles) merge map-side, so their shuffle is a few
kilobytes per group whatever the data size or skew."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurisk import schema as S
from occurisk.functions import numeric

QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_distinct_records(curated: DataFrame, group: str = S.DOMAIN, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct record_id per group (relative standard deviation
    `rsd`; 0.01 keeps estimates well inside 5%)."""
    return curated.groupBy(group).agg(
        F.approx_count_distinct(S.RECORD_ID, rsd).cast("long").alias("est_records"))


def approx_quantiles(curated: DataFrame, group: str = S.DOMAIN, col: str = S.RISK_PCT,
                     quantiles: tuple[float, ...] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of `col` per group, one row per quantile; rank
    error is at most 1/`accuracy`."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    summary = curated.groupBy(group).agg(F.percentile_approx(col, qs, accuracy).alias("v"))
    pairs = F.arrays_zip(qs.alias("quantile"), F.col("v").alias("value"))
    return summary.select(group, F.explode(pairs).alias("p")).select(group, "p.quantile", "p.value")


def frequent_roles(curated: DataFrame, share: float = 0.05) -> DataFrame:
    """Roles holding at least `share` of curated rows, with their counts.
    Counts are exact (a partial hash aggregation over a small key space);
    the total is a scalar subquery evaluated once."""
    total = curated.select(F.count(F.lit(1))).scalar()
    counts = curated.groupBy("job_role").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(share) * total)


def risk_salary_correlation(curated: DataFrame, group: str = S.DOMAIN) -> DataFrame:
    """Per group: rows and the Pearson correlation of risk percentage with
    salary; NULL with fewer than 2 rows or a constant column."""
    x, y = F.col(S.RISK_PCT).cast("double"), F.col("avg_salary_usd").cast("double")
    stats = curated.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.corr(x, y).alias("r"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"), F.count(x * y).alias("n"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0) & ~F.isnan("r")
    return stats.select(group, "rows", F.when(ok, F.col("r")).alias("correlation"))


def risk_drivers(curated: DataFrame, group: str = S.DOMAIN) -> DataFrame:
    """Per group, the least-squares model of the risk percentage on the five
    factor percentages: intercept, effects and the share of variance explained,
    all NULL where the rows don't determine them.

    Means and covariances are enough for the fit. They are aggregated in one
    pass and combine map-side, so that a task solves one row per group."""
    factors = [c for _, _, c in S.FACTORS]
    effects = [c.removesuffix("_pct") + "_effect" for c in factors]
    columns = [F.col(c).cast("double") for c in (*factors, S.RISK_PCT)]
    stats = curated.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.array(*[F.avg(c) for c in columns]).alias("means"),
        F.array(*[F.covar_pop(a, b) for a in columns for b in columns]).alias("covariances"))

    count = len(factors)

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            solved = []
            for row in frame.itertuples(index=False):
                means, spread = np.array(row.means), np.array(row.covariances).reshape(count + 1, -1)
                width = np.sqrt(np.diag(spread)[:-1])
                effect, r_squared = np.full(count, np.nan), np.nan
                if (width > 1e-9).all() and np.linalg.eigvalsh(spread[:-1, :-1] / np.outer(width, width))[0] > 1e-9:
                    effect = np.linalg.solve(spread[:-1, :-1], spread[:-1, -1])
                    r_squared = effect @ spread[:-1, -1] / spread[-1, -1] if spread[-1, -1] > 1e-18 else np.nan
                solved.append([row[0], row.rows, means[-1] - effect @ means[:-1], *effect, r_squared])
            yield pd.DataFrame(solved, columns=names)

    names = [group, "rows", "intercept", *effects, "r_squared"]
    found = stats.mapInPandas(solve, f"{group} string, rows long, " + ", ".join(f"{c} double" for c in names[2:]))
    return found.select(group, "rows", *[numeric.nan_to_null(c).alias(c) for c in names[2:]])
