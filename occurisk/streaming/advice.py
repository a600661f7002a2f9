"""Streaming advice parsing: stored advice files parsed into items as they
are written, a path's items replaced when the path is written again.

Each micro-batch keeps, per path, its newest file (greatest written_at,
then file_id), parses it and appends the items tagged with that version to
an items log, one folder per batch. The current table keeps, per path, only
the items of the newest version in the log, which is how an overwrite
replaces the items of the file it supersedes: late or repeated files never
win over a newer one, and a replayed batch rewrites only its own folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from occurisk.functions import jsontext
from occurisk.operators import advice
from occurisk.streaming import common

FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("reply_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])
LOG_SCHEMA = ("path string, written_at timestamp, file_id bigint, section_no int, item_no int, "
              "job string, advice string")
VERSIONS_SCHEMA = "path string, written_at timestamp, file_id bigint"


def start_advice_items(spark: SparkSession, files_dir: str, out_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Parse newly written advice files into the items log under `out_dir`."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        newest = advice.latest_files(batch).select("path", "written_at", "file_id")
        current = batch.join(newest, ["path", "written_at", "file_id"], "left_semi")
        docs = jsontext.with_advice_text(current).select(
            "path", "written_at", "file_id", F.col("path").alias(advice.DOC_ID), "text")
        items = advice.item_rows(docs).drop("line_no")
        keyed = items.join(docs.select(F.col(advice.DOC_ID), "path", "written_at", "file_id"), advice.DOC_ID)
        common.write_batch(keyed.select("path", "written_at", "file_id", "section_no", "item_no", "job", "advice"),
                           f"{out_dir}/items", batch_id)
        common.write_batch(newest, f"{out_dir}/versions", batch_id)

    stream = common.file_stream(spark, files_dir, FILES_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_items(spark: SparkSession, out_dir: str) -> DataFrame:
    """The items table: for each path, the items of its newest file."""
    log = common.read_batches(spark, f"{out_dir}/items", T.DataType.fromDDL(LOG_SCHEMA))
    seen = common.read_batches(spark, f"{out_dir}/versions", T.DataType.fromDDL(VERSIONS_SCHEMA))
    newest = advice.latest_files(seen.withColumn("run_id", F.lit(None).cast("long"))).select(
        "path", "written_at", "file_id")
    current = log.join(newest, ["path", "written_at", "file_id"], "left_semi")
    return current.select("path", "section_no", "item_no", "job", "advice")
