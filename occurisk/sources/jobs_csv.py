"""Header CSV folders of job records: the raw landing files, and the curated
and quarantine outputs.

Raw files may order their columns differently, and may carry extra columns.
Spark's CSV reader binds columns by position, so tasks first read the header of
each file, and no further. Then one scan takes each value from the place that
its file's header gives it. Values may hold line breaks, and then one task
reads a whole file. A look at the lines tells whether any does; if none does,
large files are split.

Writers use a double-quote escape (RFC 4180) and keep edge spaces, so text
with quotes, commas, tabs or padding survives a round trip; timestamps are
written as ISO-8601 with microseconds and offset."""

from __future__ import annotations

import csv
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occurisk import schema as S
from occurisk.session import saved

HEAD_BYTES = 1 << 14
ROWS_PER_FILE = 250_000  # about 100 MB of job records
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each file address its first line, and whether the file can't be opened from here."""
    for batch in batches:
        lines, closed = [], []
        for address in batch.column("file").to_pylist():
            line, shut = b"", False
            try:
                store, path = fs.FileSystem.from_uri(unquote(address.removeprefix("file://"))
                                                     if address.startswith("file:") else address.replace("s3a://", "s3://", 1))
                with store.open_input_stream(path) as file:
                    while b"\n" not in line and (more := file.read(HEAD_BYTES)):
                        line += more
            except (OSError, ValueError):
                shut = True
            lines.append(line.partition(b"\n")[0].removesuffix(b"\r").decode("utf-8", "replace"))
            closed.append(shut)
        yield pa.RecordBatch.from_arrays([batch.column("file"), pa.array(lines, pa.string()), pa.array(closed)], names=["file", "header", "closed"])


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """(file, header): the first line of each file under `path` that has one.

    Tasks open the files and read their first bytes. In a store that only Spark
    can read, all lines are scanned instead."""
    files = spark.read.format("binaryFile").load(path).select(F.input_file_name().alias("file"))
    heads = saved(files.mapInArrow(_first_lines, "file string, header string, closed boolean"), "csv-headers")
    if not heads.filter("closed").isEmpty():
        lines = spark.read.text(path).select("value", F.input_file_name().alias("file"), F.col("_metadata.file_block_start").alias("start"),
                                             F.monotonically_increasing_id().alias("at"))
        heads = saved(lines.filter("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header")), "csv-headers")
    return heads.select("file", "header").filter("header != ''")


def column_names(header: str, escape: str) -> list[str]:
    doubled = escape == '"'
    return next(csv.reader([header.removeprefix("\ufeff")], doublequote=doubled, escapechar=None if doubled else escape))


def has_broken_rows(spark: SparkSession, path: str, escape: str) -> bool:
    """Whether a line of the CSV files under `path` is not a row of its own, or
    might be read in another way when taken alone."""
    inside = r'[^"\r]*+(?:""[^"\r]*+)*+' if escape == '"' else rf'[^"{escape * 2}\r]*+(?:{escape * 2}[^\r][^"{escape * 2}\r]*+)*+'
    value = rf'(?:"{inside}"|[^",\r]*+)'
    row = rf"^(?![\x00-\x0C\x0E-\x20]+\r?\z){value}(?:,{value})*+\r?\z"
    lines = spark.read.option("lineSep", "\n").text(path)
    return bool(lines.agg(F.max(~F.col("value").rlike(row))).first()[0])


def read_by_header(spark: SparkSession, path: str, columns: tuple[str, ...], others: bool = False,
                   multi_line: bool | None = None, escape: str = '"') -> DataFrame:
    """Read header CSV files under `path` as text, binding `columns` by each
    file's header name. With `others`, every other named column of any file
    follows in order of name, NULL where a file lacks it. Of columns that share
    a name the first counts. Raises, naming the file, when a file lacks one of
    `columns`. `escape` is the character before a quote inside quotes, and
    `multi_line` whether values hold line breaks, by default found out.

    The driver gets one row per layout, not per file."""
    heads = file_headers(spark, path)
    found = heads.groupBy("header").agg(F.min("file").alias("file")).orderBy("header").collect()
    layouts = [column_names(row["header"], escape) for row in found]
    for row, names in zip(found, layouts):
        missing = [c for c in columns if c not in names]
        if missing:
            raise ValueError(f"{row['file']} lacks required columns: {', '.join(missing)}")
    taken = {c.lower() for c in columns}
    further = {n.lower(): n for names in layouts for n in reversed(names) if n and n.lower() not in taken}
    wanted = [*columns, *(sorted(further.values()) if others else ())]
    if not layouts:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in wanted]))
    if multi_line is None:
        multi_line = has_broken_rows(spark, path, escape)
    positions = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(max(map(len, layouts)))])
    rows = (spark.read.schema(positions).option("header", True).option("quote", '"').option("escape", escape)
            .option("multiLine", multi_line).csv(path))
    if len(layouts) == 1:
        return rows.select([F.col(f"_c{layouts[0].index(c)}").alias(c) for c in wanted])
    numbers = F.create_map(*[F.lit(x) for i, row in enumerate(found) for x in (row["header"], i)])
    layout_of = heads.select("file", numbers[F.col("header")].alias("_layout"))

    def bound(c: str) -> Column:
        places = {i: names.index(c) for i, names in enumerate(layouts) if c in names}
        return F.coalesce(*[F.when(F.col("_layout").isin([i for i in places if places[i] == at]), F.col(f"_c{at}")) for at in sorted(set(places.values()))])

    return rows.withColumn("file", F.input_file_name()).join(layout_of, "file").select([bound(c).alias(c) for c in wanted])


def read_raw_jobs(spark: SparkSession, path: str, **options) -> DataFrame:
    """Raw job records from header CSV files, all values as text, bound by
    header name. `options` are those of `read_by_header`."""
    return read_by_header(spark, path, S.RAW_COLUMNS, **options)


def type_landed_text(raw_text: DataFrame) -> DataFrame:
    """Give text-read raw records the landed types: bigint id and UTC
    timestamps; the measures stay text for curation to parse."""
    return raw_text.withColumns({
        S.RECORD_ID: F.col(S.RECORD_ID).try_cast("bigint"),
        S.SURVEYED_AT: F.col(S.SURVEYED_AT).try_cast("timestamp"),
        S.LANDED_AT: F.col(S.LANDED_AT).try_cast("timestamp"),
    })


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV folder, replacing what was there. One task reads a
    whole file, so no file gets more than ROWS_PER_FILE rows."""
    (df.write.mode("overwrite").option("header", True).option("maxRecordsPerFile", ROWS_PER_FILE)
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .csv(path))


def write_curated_jobs(curated: DataFrame, path: str) -> None:
    write_csv(curated, path)


def write_quarantine_jobs(quarantine: DataFrame, path: str) -> None:
    write_csv(quarantine, path)


def require_data_files(spark: SparkSession, path: str) -> None:
    """Fail when `path` holds no data file (Spark skips '_' and '.' files).
    Only file names are listed; no content is read."""
    found = spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
    if not found:
        raise FileNotFoundError(f"no data file under {path}")


def read_typed(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Read a header CSV folder of any number of part files, binding columns
    by name and casting each to its type in `schema`. With `others`, all further
    columns follow as text. Pass `escape="\\\\"` for folders written with
    Spark's default escape."""
    require_data_files(spark, path)
    text = read_by_header(spark, path, tuple(f.name for f in schema.fields), **options)
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields], *text.columns[len(schema):])


def read_curated_jobs(spark: SparkSession, path: str, **options) -> DataFrame:
    return read_typed(spark, path, S.curated_schema(), **options)


def read_quarantine_jobs(spark: SparkSession, path: str, **options) -> DataFrame:
    return read_typed(spark, path, S.quarantine_schema(), **options)
