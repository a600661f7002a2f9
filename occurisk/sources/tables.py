"""Loading the landed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` (Parquet, with column pruning and
    filter pushdown left to the scan)."""
    return spark.read.parquet(table_path(data_dir, name))


def job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "job_records")


def advice_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "advice_replies")


def model_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "model_requests")


def advice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "advice_files")
