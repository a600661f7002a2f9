"""Report jobs over curated rows: headline figures, domain and role
aggregates, rankings, the extreme rows fed to advice prompts and the prompt
and request tables. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurisk import schema as S
from occurisk.operators import enrich, prompts, ranking, reports
from occurisk.plans.curation import CURATED_SQL, curated, raw

DRILL_DOWN_ROLE = "Software Engineer"


def overall_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overall_risk(curated(spark, data_dir))


def risk_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_by_domain(curated(spark, data_dir))


def distinct_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_roles(curated(spark, data_dir))


def role_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.role_summary(curated(spark, data_dir))


def factor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.factor_profile(curated(spark, data_dir))


def domain_factor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.domain_factor_profile(curated(spark, data_dir))


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_level_counts(curated(spark, data_dir))


def top_risk_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_risk_roles(curated(spark, data_dir))


def strategic_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.strategic_roles(curated(spark, data_dir))


def upskilling_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.upskilling_roles(curated(spark, data_dir))


def experience_vs_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.experience_vs_risk(curated(spark, data_dir))


def salary_vs_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_vs_risk(curated(spark, data_dir))


def rows_for_role(spark: SparkSession, data_dir: str, role: str = DRILL_DOWN_ROLE) -> DataFrame:
    """Drill-down on one role; the default is the most frequent role."""
    return reports.rows_for_role(curated(spark, data_dir), role)


def unmapped_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unmapped_roles(curated(spark, data_dir))


def role_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.role_spelling_variants(raw(spark, data_dir))


def clip_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job growth rate floored at zero beside the original."""
    out = enrich.clip_lower(curated(spark, data_dir), "job_growth_rate", "growth_floor_zero")
    return out.select(S.RECORD_ID, S.LANDED_AT, "job_growth_rate", "growth_floor_zero")


def format_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-role risk and training labels."""
    return reports.format_labels(reports.role_summary(curated(spark, data_dir)))


HIGH_COLUMNS = ["rank", S.RECORD_ID, "job_role", S.RISK_PCT, "task_repetition_pct",
                "creativity_requirement_pct"]
LOW_COLUMNS = ["rank", S.RECORD_ID, "job_role", S.RISK_PCT, "creativity_requirement_pct",
               "analytical_complexity_pct", "social_interaction_pct"]


def highest_risk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.highest_risk_rows(curated(spark, data_dir)).select(*HIGH_COLUMNS)


def lowest_risk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.lowest_risk_rows(curated(spark, data_dir)).select(*LOW_COLUMNS)


def extreme_rows_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.extremes_by_domain(curated(spark, data_dir))


def serialize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = curated(spark, data_dir)
    return prompts.serialize_rows(ranking.highest_risk_rows(rows), ranking.lowest_risk_rows(rows))


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.build_prompts(curated(spark, data_dir))


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.build_requests(prompts.build_prompts(curated(spark, data_dir)))


def exposure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.exposure_cube(curated(spark, data_dir))


def retraining_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.retraining_options(curated(spark, data_dir))


def domain_risk_from_raw(raw_records: DataFrame) -> DataFrame:
    """Mean risk per domain of curated raw records, least exposed first."""
    from occurisk.operators import quality
    return reports.risk_by_domain(quality.curate(raw_records)[0]).select(
        S.DOMAIN, F.col("mean_risk_pct"), "rank")


# DuckDB SQL stating the same results, for tests.
RISK_BY_DOMAIN_SQL = (
    "WITH " + CURATED_SQL + ", m AS (SELECT domain, avg(automation_risk_pct) AS mean_risk_pct "
    "FROM curated GROUP BY domain) SELECT domain, mean_risk_pct, "
    "CAST(row_number() OVER (ORDER BY mean_risk_pct, domain) AS INTEGER) AS rank FROM m"
)

OVERALL_RISK_SQL = (
    "WITH " + CURATED_SQL + " SELECT count(*) AS rows, avg(automation_risk_pct) AS mean_risk_pct FROM curated"
)

RISK_LEVEL_COUNTS_SQL = (
    "WITH " + CURATED_SQL + " SELECT domain, risk_level, count(*) AS rows FROM curated GROUP BY ALL"
)

TOP_RISK_ROLES_SQL = (
    "WITH " + CURATED_SQL + ", m AS (SELECT job_role, avg(automation_risk_pct) AS mean_risk_pct "
    "FROM curated GROUP BY job_role), r AS (SELECT *, CAST(row_number() OVER "
    "(ORDER BY mean_risk_pct DESC, job_role) AS INTEGER) AS rank FROM m) "
    "SELECT job_role, mean_risk_pct, rank FROM r WHERE rank <= 10"
)
