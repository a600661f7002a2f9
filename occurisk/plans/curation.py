"""Curation jobs: raw landed records to curated and quarantine tables, with
run counts and a quality grade.

The functions taking (spark, data_dir) read the landed Parquet tables in
`data_dir` and return one lazy DataFrame each. `run_curation` is the batch
job over landed CSV files: it writes both outputs and reports the counts.
It scans the input twice (once per output); the counts ride on the first
write through `DataFrame.observe`, so no extra pass is spent on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from occurisk import schema as S
from occurisk.functions import rules
from occurisk.functions.text import col_of
from occurisk.operators import clean, enrich, quality, repair
from occurisk.sources import jobs_csv, tables

KEYS = (S.RECORD_ID, S.LANDED_AT)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.job_records(spark, data_dir)


def curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.curate(raw(spark, data_dir))[0]


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.type_records(raw(spark, data_dir))


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role, industry and education with edge spaces trimmed."""
    return clean.trim_text(raw(spark, data_dir)).select(*KEYS, *S.TEXT_COLUMNS)


def impute_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tool availability trimmed, blanks filled with 'Unknown'."""
    return clean.impute_blank(raw(spark, data_dir)).select(*KEYS, S.TOOL_COLUMN)


def map_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed role and its business domain."""
    out = clean.map_domain(clean.trim_text(raw(spark, data_dir)))
    return out.select(*KEYS, "job_role", S.DOMAIN)


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen measures parsed to doubles."""
    return clean.cast_measures(raw(spark, data_dir)).select(*KEYS, *S.MEASURE_COLUMNS)


def required_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.required_text(typed(spark, data_dir)).select(*KEYS, "text_ok")


def within_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.within_ranges(typed(spark, data_dir)).select(*KEYS, "ranges_ok")


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.valid_rows(typed(spark, data_dir))


def scale_to_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    out = enrich.scale_to_pct(quality.valid_rows(typed(spark, data_dir)))
    return out.select(*KEYS, *S.PCT_COLUMNS.values())


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    out = enrich.risk_band(quality.valid_rows(typed(spark, data_dir)))
    return out.select(*KEYS, "automation_risk_score", S.RISK_LEVEL)


def exposure_index(spark: SparkSession, data_dir: str) -> DataFrame:
    out = enrich.exposure_index(quality.valid_rows(typed(spark, data_dir)))
    return out.select(*KEYS, S.EXPOSURE_PCT)


def truncate_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    out = enrich.truncate_to_int(quality.valid_rows(typed(spark, data_dir)))
    return out.select(*KEYS, *S.INT_COLUMNS)


def curate_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows of every landed record (repeats kept)."""
    return curated(spark, data_dir)


def quarantine_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows: validity false or unknown."""
    return quality.curate(raw(spark, data_dir))[1]


def quarantine_false_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows whose validity is definitely false; rows of unknown
    validity are in neither output, as in the original job."""
    return quality.curate(raw(spark, data_dir), on_null="drop")[1]


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.run_metrics(raw(spark, data_dir))


def quality_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_status(quality.run_metrics(raw(spark, data_dir)))


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_reasons(raw(spark, data_dir))


def quarantine_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_by_file(raw(spark, data_dir))


def quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_trend(raw(spark, data_dir))


def repair_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records that pass once their numbers are read a second time."""
    return repair.recovered_rows(raw(spark, data_dir))


def curate_and_write(spark: SparkSession, raw_records: DataFrame, curated_path: str,
                     quarantine_path: str, on_null: str = "quarantine") -> DataFrame:
    """Curate typed-or-raw records, overwrite both output folders and return
    the run's one-row metrics with quarantine_ratio and status."""
    typed_rows = clean.type_records(raw_records)
    validity = rules.validity()
    observation = Observation("curation")
    observed = typed_rows.observe(observation, *quality.metric_columns(validity, F.col(S.TOOL_COLUMN), on_null))
    curated_rows = enrich.enrich_valid(observed.filter(validity))
    jobs_csv.write_curated_jobs(curated_rows, curated_path)
    jobs_csv.write_quarantine_jobs(quality.quarantine_rows(typed_rows, on_null), quarantine_path)
    counts = observation.get
    metrics = spark.createDataFrame(
        [(counts["rows_input"], counts["rows_curated"], counts["rows_quarantine"], counts["unknown_ai_tool"])],
        "rows_input bigint, rows_curated bigint, rows_quarantine bigint, unknown_ai_tool bigint")
    return quality.with_quality(metrics)


def run_curation(spark: SparkSession, raw_path: str, curated_path: str, quarantine_path: str,
                 on_null: str = "quarantine", multi_line: bool | None = None, repair_numbers: bool = False) -> DataFrame:
    """The curation job: read landed header CSV files (columns bound by
    name), write the curated and quarantine folders (replacing their
    content) and return the run metrics with the quality grade. Columns that
    the job does not know are passed through to both outputs, at the end,
    unless they are named like one that it adds. With `repair_numbers`, records
    rejected only for the way a number is written are curated, with the names of
    the repaired measures in the column `repaired`."""
    landed = jobs_csv.type_landed_text(jobs_csv.read_raw_jobs(spark, raw_path, others=True, multi_line=multi_line))
    derived = [c for c in landed.columns if c not in S.RAW_COLUMNS and c.lower() in {x.lower() for x in S.CURATED_COLUMNS}]
    landed = landed.drop(*derived)
    if repair_numbers:
        landed = repair.readable_numbers(landed).withColumn("repaired", F.array_join("repaired", ","))
    return curate_and_write(spark, landed, curated_path, quarantine_path, on_null)


def run_import_older(spark: SparkSession, older_path: str, curated_path: str, multi_line: bool | None = None) -> DataFrame:
    """Take over a curated folder written with backslashes before quotes: write
    its rows as a curated folder in the present form, other columns at the end,
    and return them as read from there. The older folder stays as it is.

    The older form may have lost white space at the ends of texts, so all texts
    are stripped of characters up to U+0020, and are NULL if nothing is left. A
    folder without domains gets them from the industry."""
    needed = tuple(c for c in S.CURATED_COLUMNS if c != S.DOMAIN)
    rows = jobs_csv.read_by_header(spark, older_path, needed, others=True, multi_line=multi_line, escape="\\")
    stripped = {c: F.regexp_replace(col_of(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "") for c in rows.columns}
    rows = enrich.ensure_domain(rows.select(*[F.when(x != "", x).alias(c) for c, x in stripped.items()]))
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in S.curated_schema()}
    others = [c for c in rows.columns if c not in typed]
    jobs_csv.write_curated_jobs(rows.select(*[x.alias(c) for c, x in typed.items()], *others), curated_path)
    return jobs_csv.read_curated_jobs(spark, curated_path, others=True)


# DuckDB SQL stating the same results, for tests. TYPED_JOBS_SQL is the typed
# layout with a nullable validity flag; the queries below build on it.
_NUMBER = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
_NAN = r"^\s*[nN][aA][nN]\s*$"


def _parsed(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '{_NAN}') THEN CAST('NaN' AS DOUBLE) "
            f"WHEN regexp_matches({c}, '{_NUMBER}') THEN CAST(regexp_extract({c}, '{_NUMBER}', 1) AS DOUBLE) "
            f"END AS {c}")


_ROLE_CASES = " ".join(
    f"WHEN lower(trim(job_role, ' ')) IN ({', '.join(repr(r) for r in roles)}) THEN '{domain}'"
    for domain, roles in S.DOMAIN_ROLES.items())

TYPED_JOBS_SQL = (
    "typed AS (SELECT record_id, "
    + ", ".join(f"trim({c}, ' ') AS {c}" for c in S.TEXT_COLUMNS)
    + f", CASE WHEN {S.TOOL_COLUMN} IS NULL OR trim({S.TOOL_COLUMN}, ' ') = '' THEN 'Unknown' "
    + f"ELSE trim({S.TOOL_COLUMN}, ' ') END AS {S.TOOL_COLUMN}, "
    + ", ".join(_parsed(c) for c in S.MEASURE_COLUMNS)
    + f", source_file, surveyed_at, landed_at, CASE {_ROLE_CASES} ELSE 'Other' END AS domain "
    + "FROM job_records), "
    + "checked AS (SELECT *, ("
    + " AND ".join(f"({c} IS NOT NULL AND {c} <> '')" for c in S.TEXT_COLUMNS)
    + " AND "
    + " AND ".join(f"({c} BETWEEN {lo} AND {hi})" for c, lo, hi in S.RANGE_RULES)
    + ") AS is_valid FROM typed)"
)

RUN_METRICS_SQL = (
    "WITH " + TYPED_JOBS_SQL + " SELECT count(*) AS rows_input, "
    "count(*) FILTER (WHERE is_valid) AS rows_curated, "
    "count(*) FILTER (WHERE is_valid IS NOT TRUE) AS rows_quarantine, "
    "count(*) FILTER (WHERE is_valid AND ai_tool_availability = 'Unknown') AS unknown_ai_tool "
    "FROM checked"
)

QUALITY_STATUS_SQL = (
    "WITH " + TYPED_JOBS_SQL + ", m AS (SELECT count(*) AS rows_input, "
    "count(*) FILTER (WHERE is_valid IS NOT TRUE) AS rows_quarantine FROM checked) "
    "SELECT rows_input, rows_quarantine, "
    "CASE WHEN rows_input > 0 THEN rows_quarantine::DOUBLE / rows_input END AS quarantine_ratio, "
    "CASE WHEN rows_input > 0 AND rows_quarantine::DOUBLE / rows_input > 0.2 THEN 'critical' "
    "WHEN rows_input > 0 AND rows_quarantine::DOUBLE / rows_input > 0.1 THEN 'warning' ELSE 'ok' END AS status "
    "FROM m"
)

QUARANTINE_BY_FILE_SQL = (
    "WITH " + TYPED_JOBS_SQL + ", m AS (SELECT source_file, count(*) AS rows_input, "
    "count(*) FILTER (WHERE is_valid IS NOT TRUE) AS rows_quarantine FROM checked GROUP BY source_file) "
    "SELECT source_file, rows_input, rows_quarantine, rows_quarantine::DOUBLE / rows_input AS quarantine_ratio, "
    "CASE WHEN rows_quarantine::DOUBLE / rows_input > 0.2 THEN 'critical' "
    "WHEN rows_quarantine::DOUBLE / rows_input > 0.1 THEN 'warning' ELSE 'ok' END AS status FROM m"
)

# Curated rows restricted to the columns the report SQL needs.
CURATED_SQL = (
    TYPED_JOBS_SQL + ", curated AS (SELECT *, round(automation_risk_score * 100.0, 2) AS automation_risk_pct, "
    "CASE WHEN automation_risk_score * 100.0 <= 30 THEN 'Low' "
    "WHEN automation_risk_score * 100.0 <= 70 THEN 'Medium' ELSE 'High' END AS risk_level "
    "FROM checked WHERE is_valid)"
)
