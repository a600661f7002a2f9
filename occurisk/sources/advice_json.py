"""Stored advice documents as JSON files.

Each stored file is one JSON object, usually indented over many lines, whose
key 'recommendations' holds the advice text. Files are read whole and parsed as
a column, so a malformed file yields NULL text instead of failing the job. The
files are small and many, often one to a folder: tasks list the folders, level by
level, and then open about FILES_PER_TASK files each, once. No file name passes
through the driver.

A store that pyarrow can't open is read by Spark's own reader. It skips files of
zero bytes; those are added from the driver's listing."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurisk.functions import jsontext
from occurisk.session import saved

DOCS_SCHEMA = "path string, recommendations string"
FILES_PER_TASK = 1000
BATCH_BYTES = 16 << 20


def read_advice_docs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file under `folder`: its path relative to `folder` and the
    'recommendations' text ('' for a missing key or null value, NULL for a
    file that is not valid JSON). Files and folders that Spark takes as hidden are
    left out. A missing folder gives no rows."""
    address = _address(spark, folder)
    if not _is_folder(address):
        return _read_by_spark(spark, folder)
    names = _file_names(spark, address)

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(address)
        for batch in batches:
            paths, bodies, size = [], [], 0
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(f"{root}/{path}") as file:
                    bodies.append(file.read())
                paths.append(path)
                size += len(bodies[-1])
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(bodies, pa.binary())], names=["path", "content"])
                    paths, bodies, size = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(bodies, pa.binary())], names=["path", "content"])

    files = names.repartition(_tasks(spark, names.count())).mapInArrow(contents, "path string, content binary")
    texts = jsontext.with_advice_text(files.withColumn("content", F.col("content").cast("string")), out="recommendations")
    return saved(texts.select("path", "recommendations"), "advice-texts")


def _tasks(spark: SparkSession, count: int) -> int:
    """Into how many tasks to deal `count` files or folders."""
    return max(1, min(count, spark.sparkContext.defaultParallelism), -(-count // FILES_PER_TASK))


def _address(spark: SparkSession, folder: str) -> str:
    """`folder` with the scheme of its store, as Spark resolves it."""
    if re.match(SCHEME_PATTERN, folder):
        return folder
    store = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    return f"file://{os.path.abspath(folder)}" if store.startswith("file:") else f"{store.rstrip('/')}/{folder.lstrip('/')}"


def _open(address: str) -> tuple[fs.FileSystem, str]:
    if address.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(SCHEME_PATTERN, "", address).rstrip("/")
    store, path = fs.FileSystem.from_uri(address.replace("s3a://", "s3://", 1))
    return store, path.rstrip("/")


def _is_folder(address: str) -> bool:
    """Whether pyarrow can open the store of `address` and finds a folder there."""
    try:
        store, path = _open(address)
        return store.get_file_info(path or "/").type == fs.FileType.Directory
    except (OSError, ValueError):
        return False


def _hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_")


def _file_names(spark: SparkSession, address: str) -> DataFrame:
    """The paths of all files under `address`, relative to it. Each round lists
    the folders of one level, dealt over tasks."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(address)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = [x for x in store.get_file_info(fs.FileSelector(f"{root}/{folder}")) if not _hidden(x.base_name)]
                yield pa.RecordBatch.from_arrays([pa.array([f"{folder}{x.base_name}" for x in found], pa.string()),
                                                  pa.array([x.type == fs.FileType.Directory for x in found], pa.bool_())], names=["path", "is_folder"])

    folders, count, levels = spark.createDataFrame([("",)], "path string"), 1, []
    while count:
        level = saved(folders.repartition(_tasks(spark, count)).mapInArrow(entries, "path string, is_folder boolean"), "advice-files")
        levels.append(level.filter("not is_folder").select("path"))
        folders = level.filter("is_folder").select(F.concat("path", F.lit("/")).alias("path"))
        count = folders.count()
    return reduce(DataFrame.union, levels)


def _read_by_spark(spark: SparkSession, folder: str) -> DataFrame:
    try:
        raw = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
        raw = raw.select(F.input_file_name().alias("_file"), F.col("content").cast("string"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], DOCS_SCHEMA)
        raise
    names = raw.inputFiles()
    tasks = max(spark.sparkContext.defaultParallelism, -(-len(names) // FILES_PER_TASK))
    found = saved(jsontext.with_advice_text(raw.coalesce(tasks), out="recommendations").select("_file", "recommendations"), "advice-texts")
    listed = spark.createDataFrame([(name,) for name in names], "_file string")
    empty = listed.join(found, "_file", "left_anti").withColumn("recommendations", F.lit(None).cast("string"))
    decoded = F.url_decode(F.replace(F.col("_file"), F.lit("+"), F.lit("%2B")))
    local = F.regexp_replace(decoded, SCHEME_PATTERN, "")
    root = _path_part(folder)
    relative = F.when(local.startswith(root), F.substring(local, len(root) + 1, 1 << 30)).otherwise(local)
    return found.union(empty).select(relative.alias("path"), "recommendations")


SCHEME_PATTERN = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def _path_part(folder: str) -> str:
    """The path of `folder` without scheme and authority, ending in '/'."""
    path = re.sub(SCHEME_PATTERN, "", folder)
    if not re.match(SCHEME_PATTERN, folder):
        path = os.path.abspath(path)
    return path.rstrip("/") + "/"


def write_advice_docs(docs: DataFrame, folder: str) -> None:
    """Write advice documents as JSON lines (non-ASCII unescaped, NULL
    fields written as null), replacing the folder's content."""
    docs.write.mode("overwrite").option("ignoreNullFields", False).json(folder)
