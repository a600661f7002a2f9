"""Reports over curated rows: headline figures, per-domain and per-role
aggregates and role rankings.

Aggregates group on low-cardinality keys (domain, role) and are computed
with partial map-side aggregation, so a hot role or domain costs one
partial row per task. Rankings keep the top k with a distributed
`orderBy().limit()` (TakeOrderedAndProject) before numbering the k rows.
Means treat NaN as missing and skip NULLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occurisk import schema as S
from occurisk.functions import numeric, text
from occurisk.session import saved

# Role summary: output column -> curated column averaged.
ROLE_MEANS = (
    ("mean_risk_pct", "automation_risk_pct"),
    ("mean_task_repetition_pct", "task_repetition_pct"),
    ("mean_creativity_requirement_pct", "creativity_requirement_pct"),
    ("mean_physical_labor_pct", "physical_labor_pct"),
    ("mean_analytical_complexity_pct", "analytical_complexity_pct"),
    ("mean_social_interaction_pct", "social_interaction_pct"),
    ("mean_exposure_pct", "automation_exposure_pct"),
    ("mean_salary_usd", "avg_salary_usd"),
    ("mean_experience_years", "experience_required_years"),
    ("mean_job_demand_index", "job_demand_index"),
    ("mean_job_growth_rate", "job_growth_rate"),
    ("mean_skill_complexity_score", "skill_complexity_score"),
    ("mean_training_hours", "training_hours_needed"),
    ("mean_ai_dependency_current", "ai_dependency_current"),
    ("mean_ai_dependency_future", "ai_dependency_future"),
)


def mean_of(c: str) -> Column:
    """Mean skipping NULL and NaN; NULL when no value remains."""
    return F.avg(numeric.nan_to_null(F.col(c).cast("double")))


def require_economic_columns(df: DataFrame) -> None:
    missing = [c for c in S.ECONOMIC_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"curated rows lack economic columns: {', '.join(missing)}")


def numbered(df: DataFrame, order: list[Column], out: str = "rank") -> DataFrame:
    """Number a small, already limited frame 1..n in `order`."""
    return df.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def overall_risk(curated: DataFrame) -> DataFrame:
    """Row count and mean risk percentage over all curated rows."""
    return curated.agg(F.count(F.lit(1)).alias("rows"), mean_of(S.RISK_PCT).alias("mean_risk_pct"))


def risk_by_domain(curated: DataFrame) -> DataFrame:
    """Mean risk per domain, rank 1 the least exposed (ties by domain)."""
    means = curated.groupBy(S.DOMAIN).agg(mean_of(S.RISK_PCT).alias("mean_risk_pct"))
    return numbered(means, [F.col("mean_risk_pct").asc_nulls_last(), F.col(S.DOMAIN)])


def distinct_roles(curated: DataFrame) -> DataFrame:
    """Distinct case-sensitive role spellings, numbered in code-point order.

    Roles are free text and may be many, so they are sorted in ranges and saved;
    a role's number is its place in its range after the ranges before."""
    roles = curated.select("job_role").where(F.col("job_role").isNotNull()).distinct().orderBy("job_role")
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = saved(roles.select("job_role", F.spark_partition_id().alias("part"), place.alias("place")), "sorted-roles")
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = placed.groupBy("part").count().select("part", before.alias("start"))
    return placed.join(starts, "part").select("job_role", (F.col("start") + F.col("place") + 1).cast("int").alias("role_no"))


def rows_for_role(curated: DataFrame, role: str) -> DataFrame:
    """Curated rows of one role, matched exactly (case-sensitive)."""
    return curated.filter(F.col("job_role") == F.lit(role))


def role_summary(curated: DataFrame) -> DataFrame:
    """One row per role: row count and the mean of every score, percentage
    and economic measure. Reports that rank roles can share it (cache it)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [mean_of(src).alias(out) for out, src in ROLE_MEANS if src in curated.columns]
    return curated.groupBy("job_role").agg(*aggs)


def factor_rows(df: DataFrame, key: str) -> DataFrame:
    """Unpivot the five factor means of each `key` into labelled rows."""
    means = df.groupBy(key).agg(*[mean_of(c).alias(f"f{no}") for no, _, c in S.FACTORS])
    stacked = ", ".join(f"{no}, '{label}', f{no}" for no, label, _ in S.FACTORS)
    return means.selectExpr(
        key, f"stack({len(S.FACTORS)}, {stacked}) AS (factor_no, factor, mean_pct)"
    ).withColumn("factor_no", F.col("factor_no").cast("int"))


def factor_profile(curated: DataFrame) -> DataFrame:
    """Five labelled factor means per role."""
    return factor_rows(curated, "job_role")


def domain_factor_profile(curated: DataFrame) -> DataFrame:
    """Five labelled factor means per domain."""
    return factor_rows(curated, S.DOMAIN)


def risk_level_counts(curated: DataFrame) -> DataFrame:
    """Curated rows per (domain, risk level)."""
    return curated.groupBy(S.DOMAIN, S.RISK_LEVEL).agg(F.count(F.lit(1)).alias("rows"))


def top_roles(summary: DataFrame, by: str, k: int, columns: list[str]) -> DataFrame:
    """The k roles with the highest `by` (NULL lowest), rank 1 highest, ties
    by role in code-point order."""
    order = [F.col(by).desc_nulls_last(), F.col("job_role").asc()]
    top = summary.orderBy(*order).limit(k)
    return numbered(top, order).select(*columns, "rank")


def top_risk_roles(curated: DataFrame, k: int = 10) -> DataFrame:
    summary = curated.groupBy("job_role").agg(mean_of(S.RISK_PCT).alias("mean_risk_pct"))
    return top_roles(summary, "mean_risk_pct", k, ["job_role", "mean_risk_pct"])


def strategic_roles(curated: DataFrame, k: int = 20) -> DataFrame:
    """Riskiest roles with mean salary and demand beside their risk."""
    require_economic_columns(curated)
    summary = curated.groupBy("job_role").agg(
        mean_of(S.RISK_PCT).alias("mean_risk_pct"),
        mean_of("avg_salary_usd").alias("mean_salary_usd"),
        mean_of("job_demand_index").alias("mean_job_demand_index"))
    return top_roles(summary, "mean_risk_pct", k,
                     ["job_role", "mean_risk_pct", "mean_salary_usd", "mean_job_demand_index"])


def upskilling_roles(curated: DataFrame, k: int = 12) -> DataFrame:
    """Roles needing the most training hours, with future AI dependence."""
    require_economic_columns(curated)
    summary = curated.groupBy("job_role").agg(
        mean_of("training_hours_needed").alias("mean_training_hours"),
        mean_of("ai_dependency_future").alias("mean_ai_dependency_future"))
    return top_roles(summary, "mean_training_hours", k,
                     ["job_role", "mean_training_hours", "mean_ai_dependency_future"])


def experience_vs_risk(curated: DataFrame, k: int = 10) -> DataFrame:
    """Riskiest roles with mean experience, and that mean floored at 0 as
    `education_score` (a legacy name; it does not use education_level)."""
    require_economic_columns(curated)
    summary = curated.groupBy("job_role").agg(
        mean_of(S.RISK_PCT).alias("mean_risk_pct"),
        mean_of("experience_required_years").alias("mean_experience_years"))
    top = top_roles(summary, "mean_risk_pct", k,
                    ["job_role", "mean_risk_pct", "mean_experience_years"])
    return top.withColumn("education_score", numeric.floor_at("mean_experience_years")).select(
        "job_role", "mean_risk_pct", "mean_experience_years", "education_score", "rank")


def salary_vs_risk(curated: DataFrame, k: int = 10) -> DataFrame:
    """Riskiest roles with their mean (truncated) salary."""
    require_economic_columns(curated)
    summary = curated.groupBy("job_role").agg(
        mean_of(S.RISK_PCT).alias("mean_risk_pct"),
        mean_of("avg_salary_usd").alias("mean_salary_usd"))
    return top_roles(summary, "mean_risk_pct", k, ["job_role", "mean_risk_pct", "mean_salary_usd"])


def unmapped_roles(curated: DataFrame) -> DataFrame:
    """Role spellings that fell outside the taxonomy, with row counts."""
    return (curated.filter(F.col(S.DOMAIN) == F.lit(S.DEFAULT_DOMAIN))
            .groupBy("job_role").agg(F.count(F.lit(1)).alias("rows")))


def role_spelling_variants(raw: DataFrame) -> DataFrame:
    """Trimmed role spellings that share a lower-cased key with at least one
    other spelling, with their raw row counts."""
    role = text.trim_spaces("job_role")
    spellings = (raw.select(role.alias("job_role"))
                 .where(F.col("job_role").isNotNull() & (F.col("job_role") != ""))
                 .groupBy("job_role").agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("role_key", F.lower("job_role")))
    per_key = Window.partitionBy("role_key")
    return (spellings.withColumn("n", F.count(F.lit(1)).over(per_key))
            .where(F.col("n") >= 2).select("role_key", "job_role", "rows"))


def format_labels(summary: DataFrame) -> DataFrame:
    """Per-role labels: risk as '74.4%' and training as '212 h'."""
    return summary.select(
        "job_role",
        numeric.pct_label("mean_risk_pct").alias("risk_label"),
        numeric.whole_label("mean_training_hours").alias("hours_label"))

def exposure_cube(curated: DataFrame) -> DataFrame:
    """Counts and means for every combination of domain, industry and education
    level, with NULL for 'all'; curated rows have no NULL in these columns."""
    return curated.cube(S.DOMAIN, "industry", "education_level").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(S.RISK_LEVEL) == "High").alias("high_risk_rows"),
        mean_of(S.RISK_PCT).alias("mean_risk_pct"), mean_of(S.EXPOSURE_PCT).alias("mean_exposure_pct"), mean_of("avg_salary_usd").alias("mean_salary_usd"))


def retraining_options(curated: DataFrame, k: int = 3) -> DataFrame:
    """For each role of the taxonomy, the k roles of lower mean risk whose five
    mean factors are nearest, ties by name, with the change in risk and salary.

    Each role gets the list of all roles, which the taxonomy bounds."""
    factors = [c for _, _, c in S.FACTORS]
    roles = curated.filter(F.col(S.DOMAIN) != S.DEFAULT_DOMAIN).groupBy(F.lower("job_role").alias("job_role")).agg(
        mean_of(S.RISK_PCT).alias("risk"), mean_of("avg_salary_usd").alias("salary"), F.array(*[mean_of(c) for c in factors]).alias("factors"))
    every = F.collect_list(F.struct("job_role", "risk", "salary", "factors")).over(Window.partitionBy(F.lit(0)))
    square = lambda a, b: (a - b) * (a - b)
    away = lambda other: F.sqrt(F.aggregate(F.zip_with("factors", other["factors"], square), F.lit(0.0), lambda total, x: total + x))
    lower = F.filter("every", lambda other: other["risk"] < F.col("risk"))
    options = F.array_sort(F.transform(lower, lambda other: F.struct(
        away(other).alias("distance"), other["job_role"].alias("option"), (F.col("risk") - other["risk"]).alias("risk_drop"),
        (other["salary"] - F.col("salary")).alias("salary_change"))))
    found = roles.withColumn("every", every).select("job_role", F.posexplode(F.slice(options, 1, k)).alias("place", "o"))
    return found.select("job_role", (F.col("place") + 1).alias("rank"), "o.option", "o.distance", "o.risk_drop", "o.salary_change")
