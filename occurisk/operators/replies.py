"""Model replies: extracting the advice text, choosing the reply to store
per (run, group) and summarising reply health per run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurisk.functions import jsontext

GROUP_KEY = "group_key"


def extract_response_text(replies: DataFrame, body: str = "body", out: str = "text") -> DataFrame:
    """Add the text of the first content block, or NULL when there is none."""
    return jsontext.with_response(replies, body, "_response").withColumn(out, F.col("_response_text")).drop(
        "_response", "_response_valid", "_response_text")


def store_advice(replies: DataFrame) -> DataFrame:
    """Per (run_id, group_key), the latest attempt that carries text, by
    requested_at and then reply_id. A NULL group_key is its own group.
    `max_by` is aggregated map-side first, so a run with many retries
    costs one partial row per task."""
    with_text = extract_response_text(replies).where(F.col("text").isNotNull())
    latest = with_text.groupBy("run_id", GROUP_KEY).agg(
        F.max_by(F.struct("reply_id", "text"), F.struct("requested_at", "reply_id")).alias("pick"))
    return latest.select("run_id", GROUP_KEY, F.col("pick.reply_id").alias("reply_id"),
                         F.col("pick.text").alias("recommendations"))


def reply_health(replies: DataFrame) -> DataFrame:
    """Per run: attempts, usable texts, HTTP errors, timeouts, invalid and
    empty bodies, groups and groups left without text. Two partial
    aggregations: per (run, group), then per run."""
    rows = jsontext.with_response(replies).select(
        "run_id", GROUP_KEY,
        F.col("response_text").isNotNull().alias("has_text"),
        (F.col("status_code").isNotNull() & (F.col("status_code") != 200)).alias("http_error"),
        F.col("status_code").isNull().alias("timeout"),
        (F.col("body").isNotNull() & ~F.col("response_valid")).alias("invalid_json"),
        F.coalesce(F.size("response.content") == 0, F.lit(False)).alias("empty_content"))
    per_group = rows.groupBy("run_id", GROUP_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("has_text").alias("with_text"),
        F.count_if("http_error").alias("http_errors"),
        F.count_if("timeout").alias("timeouts"),
        F.count_if("invalid_json").alias("invalid_json"),
        F.count_if("empty_content").alias("empty_content"))
    return per_group.groupBy("run_id").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("with_text").alias("with_text"),
        F.sum("http_errors").alias("http_errors"),
        F.sum("timeouts").alias("timeouts"),
        F.sum("invalid_json").alias("invalid_json"),
        F.sum("empty_content").alias("empty_content"),
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("with_text") == 0).alias("groups_without_text"))
