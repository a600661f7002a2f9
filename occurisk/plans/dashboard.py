"""The dashboard refresh: every number table of the dashboard from one read of
the curated folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurisk import schema as S
from occurisk.functions import numeric
from occurisk.operators import reports
from occurisk.session import saved
from occurisk.sources import jobs_csv

# Rankings of roles: the mean they rank by, how many roles, and further means.
RANKINGS = {
    "top_risk_roles": ("mean_risk_pct", 10, []),
    "strategic_roles": ("mean_risk_pct", 20, ["mean_salary_usd", "mean_job_demand_index"]),
    "upskilling_roles": ("mean_training_hours", 12, ["mean_ai_dependency_future"]),
    "experience_vs_risk": ("mean_risk_pct", 10, ["mean_experience_years"]),
    "salary_vs_risk": ("mean_risk_pct", 10, ["mean_salary_usd"]),
}
NUMBERS = "dataset string, label string, measure string, value double"


def dashboard_tables(curated: DataFrame) -> dict[str, DataFrame]:
    """The eight tables of the dashboard by name, each as the report of that
    name gives it. One aggregation yields all means, per role, per domain and
    overall; the tables are made from its few rows."""
    reports.require_economic_columns(curated)
    means = [reports.mean_of(source).alias(name) for name, source in reports.ROLE_MEANS]
    groups = curated.groupingSets([["job_role"], [S.DOMAIN], []], "job_role", S.DOMAIN)
    summary = saved(groups.agg(F.grouping_id().alias("level"), F.count(F.lit(1)).alias("rows"), *means), "dashboard")
    roles, domains, overall = (summary.filter(F.col("level") == level) for level in (1, 2, 3))
    stacked = ", ".join(f"{no}, '{label}', mean_{column}" for no, label, column in S.FACTORS)
    tables = {
        "overall_risk": overall.select("rows", "mean_risk_pct"),
        "risk_by_domain": reports.numbered(domains.select(S.DOMAIN, "mean_risk_pct"), [F.col("mean_risk_pct").asc_nulls_last(), F.col(S.DOMAIN)]),
        "factor_profile": roles.selectExpr("job_role", f"stack({len(S.FACTORS)}, {stacked}) AS (factor_no, factor, mean_pct)"),
        **{name: reports.top_roles(roles, by, k, ["job_role", by, *others]) for name, (by, k, others) in RANKINGS.items()},
    }
    tables["experience_vs_risk"] = tables["experience_vs_risk"].withColumn("education_score", numeric.floor_at("mean_experience_years"))
    return tables


def numbers(dataset: str, table: DataFrame) -> DataFrame:
    """One row per number of a dashboard table."""
    label = next((F.col(c) for c in (S.DOMAIN, "job_role") if c in table.columns), F.lit(""))
    if dataset == "factor_profile":
        return table.select(F.lit(dataset).alias("dataset"), label.alias("label"), F.col("factor").alias("measure"), F.col("mean_pct").alias("value"))
    measures = [c for c in table.columns if c not in (S.DOMAIN, "job_role")]
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])
    return table.select(F.lit(dataset).alias("dataset"), label.alias("label"), F.inline(pairs))


def run_dashboard(spark: SparkSession, curated_path: str, tables_path: str) -> DataFrame:
    """The refresh job: read every part file of the curated folder, write the
    eight tables as Parquet under `tables_path`, replacing earlier ones, and
    return all their numbers."""
    written = []
    for name, table in dashboard_tables(jobs_csv.read_curated_jobs(spark, curated_path)).items():
        table.write.mode("overwrite").parquet(f"{tables_path}/{name}")
        written.append(numbers(name, spark.read.parquet(f"{tables_path}/{name}")))
    return reduce(DataFrame.union, written)
