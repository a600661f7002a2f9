"""A curated table that landed files are merged into as they come.

Merging writes only what the new files hold: per record its newest version,
the invalid versions for the quarantine, and the names of the files. The last
step appends one line to a log, and readers see nothing of a merge before it, so
the table, its quarantine and its list of merged files change together. Readers
take each record's newest version over all merges; `compact` writes that down, so
that older merges need not be read. One writer may work on a table at a time."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurisk import schema as S
from occurisk.operators import versions
from occurisk.session import saved

LOG = "version long, folder string, compacted boolean"
PERIODS = ("day", "week", "month", "quarter", "year")


def log(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    """The entries (version, folder, compacted) of a table's log in order."""
    try:
        entries = spark.read.schema(LOG).json(f"{path}/log").orderBy("version").collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return []
        raise
    return [tuple(entry) for entry in entries]


def _commit(spark: SparkSession, path: str, folder: str, compacted: bool) -> None:
    version = max((v for v, _, _ in log(spark, path)), default=0) + 1
    spark.createDataFrame([(version, folder, compacted)], LOG).coalesce(1).write.mode("append").json(f"{path}/log")


def _union(spark: SparkSession, path: str, folders: list[str], part: str) -> DataFrame | None:
    tables = [spark.read.parquet(f"{path}/{folder}/{part}") for folder in folders]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables) if tables else None


def merged_files(spark: SparkSession, path: str) -> DataFrame:
    """The names of all files that were merged."""
    files = _union(spark, path, [f for _, f, compacted in log(spark, path) if not compacted], "files")
    return spark.createDataFrame([], f"{S.SOURCE_FILE} string") if files is None else files


def merge_files(landed: DataFrame, path: str, period: str = "month") -> int:
    """Merge the files of `landed`, raw records with `source_file`, that the
    table doesn't hold yet, and return their number.

    Files are merged in landing order, those that landed in one `period` (UTC)
    together. A merge that fails leaves the table as it was, and its files are
    merged next time."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}, not {period!r}")
    spark = landed.sparkSession
    began = F.date_trunc(period, versions.utc_date(S.LANDED_AT).cast("timestamp")).cast("date")
    files = landed.groupBy(S.SOURCE_FILE, began.alias("period")).agg(F.lit(1).alias("one")).drop("one")
    files = saved(files.join(merged_files(spark, path), S.SOURCE_FILE, "left_anti"), "landed-files")
    for (start,) in files.select("period").distinct().orderBy("period").collect():  # one row per period
        batch = files.filter(F.col("period") == F.lit(start)).select(S.SOURCE_FILE)
        rows = landed.filter(began == F.lit(start)).join(batch, S.SOURCE_FILE, "left_semi")
        typed = saved(versions.checked_rows(rows), "checked-rows")  # both outputs below read it
        state, rejected = versions.merge_checked(None, typed)
        folder = f"merge-{uuid.uuid4().hex}"
        state.write.parquet(f"{path}/{folder}/rows")
        rejected.write.parquet(f"{path}/{folder}/rejected")
        batch.write.parquet(f"{path}/{folder}/files")
        _commit(spark, path, folder, False)
    return files.select(S.SOURCE_FILE).distinct().count()


def _newest(spark: SparkSession, path: str) -> DataFrame:
    entries = log(spark, path)
    since = max((v for v, _, compacted in entries if compacted), default=0)
    rows = _union(spark, path, [folder for v, folder, _ in entries if v >= since], "rows")
    if rows is None:
        raise FileNotFoundError(f"no file was merged into {path} yet")
    return versions.latest_versions(rows)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The curated rows of all records whose newest version is valid."""
    return versions.live(_newest(spark, path))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The invalid versions of all merged files, each once per landed row."""
    rejected = _union(spark, path, [f for _, f, compacted in log(spark, path) if not compacted], "rejected")
    if rejected is None:
        raise FileNotFoundError(f"no file was merged into {path} yet")
    return rejected


def compact(spark: SparkSession, path: str) -> None:
    """Write each record's newest version, marks of removed records included,
    as one table that later reads start from."""
    folder = f"compacted-{uuid.uuid4().hex}"
    _newest(spark, path).write.parquet(f"{path}/{folder}/rows")
    _commit(spark, path, folder, True)
