"""Shared pieces of the streaming jobs.

Sinks are `foreachBatch` writers that put each micro-batch in its own folder
named by batch id and overwrite it. Spark records a batch as committed in
the checkpoint only after the writer returns, so a batch interrupted by a
failure is replayed with the same id and the same input files, and its
folder is rewritten rather than appended to: output is exactly once, and a
restart from the checkpoint resumes after the last committed batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a partial
    write of an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed batch folders under `root` (none yet gives no rows),
    with the batch id as a column."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    try:
        return spark.read.schema(full).parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                files_per_batch: int = 1000) -> DataFrame:
    """A stream over Parquet files landing in `landing_dir`, oldest first,
    at most `files_per_batch` files per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False)
            .parquet(landing_dir))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, re-raising its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
