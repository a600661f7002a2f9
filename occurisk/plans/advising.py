"""Advice jobs: model replies to stored advice, and stored advice files to
structured job / advice rows. Each query function takes (spark, data_dir);
the `run_*` functions are the batch jobs over folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from occurisk.operators import advice, prompts, replies, requests
from occurisk.plans.curation import curated
from occurisk.session import work_dir
from occurisk.sources import advice_json, jobs_csv, tables


def docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One advice document per stored file: doc_id = file_id, its text."""
    return advice.docs_from_files(tables.advice_files(spark, data_dir))


def extract_response_text(spark: SparkSession, data_dir: str) -> DataFrame:
    out = replies.extract_response_text(tables.advice_replies(spark, data_dir))
    return out.select("reply_id", "text")


def store_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the advice of every run and group in a new folder and return it."""
    return run_store_advice(spark, data_dir, work_dir(spark, "stored-advice"))


def reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.reply_health(tables.advice_replies(spark, data_dir))


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.unanswered(tables.model_requests(spark, data_dir), tables.advice_replies(spark, data_dir))


def advice_role_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.role_coverage(tables.model_requests(spark, data_dir), replies.store_advice(tables.advice_replies(spark, data_dir)))


def model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.model_usage(tables.advice_replies(spark, data_dir))


def role_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.role_decisions(curated(spark, data_dir), tables.advice_files(spark, data_dir))


def latest_advice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.latest_files(tables.advice_files(spark, data_dir))


def clean_advice_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.clean_advice_text(docs(spark, data_dir))


def explode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.explode_lines(docs(spark, data_dir))


def assign_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.assign_sections(docs(spark, data_dir))


def extract_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.extract_items(docs(spark, data_dir))


def split_job_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.split_job_advice(docs(spark, data_dir))


def advice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.advice_report(docs(spark, data_dir))


def advice_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.advice_format_check(docs(spark, data_dir))


def advice_unknown_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    items = advice.split_job_advice(docs(spark, data_dir))
    return advice.unknown_roles(items, curated(spark, data_dir))


def advice_items_of(stored: DataFrame) -> DataFrame:
    """Items of stored documents keyed by path: path, section_no, item_no,
    job, advice. Documents with NULL text (invalid files) give no items."""
    keyed = stored.select(F.col("path").alias(advice.DOC_ID), F.col("recommendations").alias("text"))
    items = advice.item_rows(keyed)
    return items.select(F.col(advice.DOC_ID).alias("path"), "section_no", "item_no", "job", "advice")


def run_advice_items(spark: SparkSession, docs_folder: str, items_path: str) -> tuple[DataFrame, int]:
    """The advice parsing job: read every stored advice file under
    `docs_folder`, write its items as Parquet to `items_path` (replacing it)
    and return (items, number of invalid files)."""
    observation = Observation("advice files")
    stored = advice_json.read_advice_docs(spark, docs_folder).observe(
        observation, F.count_if(F.col("recommendations").isNull()).alias("invalid_files"))
    advice_items_of(stored).write.mode("overwrite").parquet(items_path)
    return spark.read.parquet(items_path), observation.get["invalid_files"]


def run_advice_requests(spark: SparkSession, curated_path: str, requests_path: str) -> DataFrame:
    """The advice request job: read the whole curated CSV folder, build one
    request for all roles and one per domain, write them as JSON lines to
    `requests_path` (replacing it) and return the request rows."""
    rows = jobs_csv.read_curated_jobs(spark, curated_path)
    requests = prompts.build_requests(prompts.build_prompts(rows))
    requests.write.mode("overwrite").option("ignoreNullFields", False).json(requests_path)
    return requests


def run_store_advice(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Store the advice document of every (run, group) as JSON lines, replacing
    what `folder` held, and return the stored rows."""
    stored = replies.store_advice(tables.advice_replies(spark, data_dir))
    advice_json.write_advice_docs(stored, folder)
    return spark.read.schema(stored.schema).json(folder)


# DuckDB SQL stating the same result, for tests.
LATEST_ADVICE_FILES_SQL = (
    "SELECT path, file_id, run_id, written_at FROM advice_files "
    "QUALIFY row_number() OVER (PARTITION BY path ORDER BY written_at DESC, file_id DESC) = 1"
)

# Items of the table advice_texts (file_id, text): the section of a line is the
# last header at or above it. SPACE is white space as advice parsing sees it.
_SPACE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_BREAK = r"\r\n|[\n\r\x{0b}\x{0c}\x{1c}-\x{1e}\x{85}\x{2028}\x{2029}]"
ADVICE_ITEMS_SQL = f"""
WITH pieces AS (
  SELECT file_id, regexp_split_to_array(replace(replace(replace(replace(text, '#', ''), '**', ''), '|', ''), '---', ''), '{_BREAK}') AS lines
  FROM advice_texts),
split AS (
  SELECT file_id, generate_subscripts(lines, 1) AS pos, regexp_replace(unnest(lines), '^{_SPACE}+|{_SPACE}+$', '', 'g') AS line FROM pieces),
headed AS (
  SELECT *, CASE WHEN starts_with(line, '1.') OR contains(lower(line), 'personnes exposées') THEN 1
    WHEN starts_with(line, '2.') OR contains(lower(line), 'entreprises') THEN 2
    WHEN starts_with(line, '3.') OR contains(lower(line), 'postes à préserver') OR contains(lower(line), 'postes a preserver') THEN 3 END AS header
  FROM split WHERE line <> ''),
placed AS (SELECT *, last_value(header IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY pos) AS section_no FROM headed),
items AS (
  SELECT file_id, pos, section_no, regexp_replace(regexp_replace(line, '^\\d+\\.{_SPACE}*', ''), '^-+{_SPACE}*', '') AS item
  FROM placed WHERE header IS NULL AND section_no IS NOT NULL)
SELECT file_id, section_no, row_number() OVER (PARTITION BY file_id, section_no ORDER BY pos) AS item_no,
  regexp_replace(split_part(item, ':', 1), '{_SPACE}+$', '') AS job,
  regexp_replace(substr(item, strpos(item, ':') + 1), '^{_SPACE}+', '') AS advice
FROM items WHERE contains(item, ':')
"""
