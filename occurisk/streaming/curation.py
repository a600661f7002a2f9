"""Streaming curation: landed files curated as they arrive, plus running
per-landing-day counts and the on-time daily risk per domain.

All three read the landing folder as a file stream (oldest file first) and
resume from their checkpoint after a stop. No batch looks at later files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from occurisk import schema as S
from occurisk.functions import rules
from occurisk.operators import quality
from occurisk.operators.clean import type_records
from occurisk.operators.enrich import enrich_valid
from occurisk.operators.versions import MICROS_PER_HOUR, delay_micros, utc_date
from occurisk.streaming import common

ON_TIME_HOURS = 48.0


def start_curation(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                   files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Curate each micro-batch of landed raw rows into `out_dir/curated` and
    `out_dir/quarantine`, one folder per batch, exactly once."""
    curated_root, quarantine_root = f"{out_dir}/curated", f"{out_dir}/quarantine"

    def sink(batch: DataFrame, batch_id: int) -> None:
        typed = type_records(batch).persist()
        common.write_batch(enrich_valid(quality.valid_rows(typed)), curated_root, batch_id)
        common.write_batch(quality.quarantine_rows(typed), quarantine_root, batch_id)
        typed.unpersist()

    stream = common.file_stream(spark, landing_dir, S.raw_schema(), files_per_batch)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def curated_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Curated rows written so far by `start_curation`."""
    return common.read_batches(spark, f"{out_dir}/curated", S.curated_schema()).drop(common.BATCH_COL)


def quarantine_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return common.read_batches(spark, f"{out_dir}/quarantine", S.quarantine_schema()).drop(common.BATCH_COL)


METRICS_SCHEMA = ("landing_day date, rows_input bigint, rows_curated bigint, "
                  "rows_quarantine bigint, unknown_ai_tool bigint")


def start_run_metrics(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Running curation counts per UTC landing day: a stateful streaming
    aggregation (state kept in the checkpoint, so a restart does not recount)
    whose updated rows are written per batch."""
    typed = type_records(common.file_stream(spark, landing_dir, S.raw_schema(), files_per_batch))
    counts = typed.groupBy(utc_date(S.LANDED_AT).alias("landing_day")).agg(
        *quality.metric_columns(rules.validity(), F.col(S.TOOL_COLUMN)))
    root = f"{out_dir}/metrics"
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: common.write_batch(df, root, batch_id))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_metrics_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest counts of every landing day, graded as a curation run."""
    from pyspark.sql import types as T
    schema = T.DataType.fromDDL(METRICS_SCHEMA)
    updates = common.read_batches(spark, f"{out_dir}/metrics", schema)
    latest = updates.groupBy("landing_day").agg(
        F.max_by(F.struct(*[c for c in schema.names if c != "landing_day"]), common.BATCH_COL).alias("m"))
    return quality.with_quality(latest.select("landing_day", "m.*"))


DAILY_SCHEMA = "survey_day date, domain string, rows bigint, risk_sum double"
LATE_SCHEMA = "landing_day date, late_rows bigint"


def start_domain_risk_daily(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                            files_per_batch: int = 1000, on_time_hours: float = ON_TIME_HOURS,
                            available_now: bool = True) -> StreamingQuery:
    """Mean risk per survey day and domain over curated rows that landed at
    most `on_time_hours` after their survey; later rows are dropped and
    counted per landing day.

    Lateness is each row's own delay (landed_at - surveyed_at). Spark's
    watermark measures lateness against the largest event time seen so far,
    and survey clocks can run ahead of landing, so the rule is applied as an
    exact filter instead. Each batch writes partial sums over one-day
    event-time windows; the table is their sum, so no state can be evicted
    too early and a replayed batch rewrites only its own partials."""
    limit = F.lit(int(on_time_hours * MICROS_PER_HOUR))

    def sink(batch: DataFrame, batch_id: int) -> None:
        curated = enrich_valid(quality.valid_rows(type_records(batch)))
        curated = curated.withColumn("_late", delay_micros() > limit).persist()
        on_time = curated.where(~F.col("_late"))
        daily = on_time.groupBy(F.window(S.SURVEYED_AT, "1 day").alias("w"), S.DOMAIN).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(S.RISK_PCT).alias("risk_sum"))
        daily = daily.select(utc_date(F.col("w.start")).alias("survey_day"), S.DOMAIN, "rows", "risk_sum")
        common.write_batch(daily, f"{out_dir}/daily", batch_id)
        late = curated.where(F.col("_late")).groupBy(utc_date(S.LANDED_AT).alias("landing_day")).agg(
            F.count(F.lit(1)).alias("late_rows"))
        common.write_batch(late, f"{out_dir}/late", batch_id)
        curated.unpersist()

    stream = common.file_stream(spark, landing_dir, S.raw_schema(), files_per_batch)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def domain_risk_daily_output(spark: SparkSession, out_dir: str) -> DataFrame:
    from pyspark.sql import types as T
    parts = common.read_batches(spark, f"{out_dir}/daily", T.DataType.fromDDL(DAILY_SCHEMA))
    return parts.groupBy("survey_day", S.DOMAIN).agg(
        F.sum("rows").alias("rows"), (F.sum("risk_sum") / F.sum("rows")).alias("mean_risk_pct"))


def late_rows_output(spark: SparkSession, out_dir: str) -> DataFrame:
    from pyspark.sql import types as T
    parts = common.read_batches(spark, f"{out_dir}/late", T.DataType.fromDDL(LATE_SCHEMA))
    return parts.groupBy("landing_day").agg(F.sum("late_rows").alias("late_rows"))
