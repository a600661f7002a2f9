"""Deterministic WARC writer and reader.

Records are range-sorted by page id, and by a hash where many share one, into
shards of about equal size, each written by a task of its own. A file is closed when its compressed size reaches a limit,
and is named by its shard and number. Headers and digests are made anew from
the payload, every record is a gzip member of its own, and nothing depends on
the clock, so a repeated run writes the same bytes. A task writes under a
temporary name and renames the finished file; the manifest is written last, and
only files it lists are read. A task that runs twice replaces its files with
equal ones.

Equal payloads of some size are stored once: the page with the largest id keeps
it and the others point there.

Odd rows: a NULL html is an empty payload, a NULL url an empty target. Pages
without an id come first and are kept as such. Repeated rows give a record
each; those that agree in all columns share a shard. An empty table gives an empty manifest and no file.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from occurisk.llm.words import text_or_empty
from occurisk.session import saved

DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long, sha256 string"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}:{digest}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.split(":")[2]
    return int(number) if number else None


def record(page_id: int | None, url: str, payload: bytes, digest: str, keeper: int | None, is_copy: bool, date: str = DATE) -> bytes:
    """One WARC record. A copy carries the HTTP header alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if is_copy else http + payload
    head = {
        "WARC-Type": "revisit" if is_copy else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
    }
    if is_copy:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(keeper, digest)}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder. Hadoop's names for S3 are taken too."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


class Shards:
    """Ranges of (page id, hash) of about equal size, each starting at a bound."""

    def __init__(self, ids: np.ndarray, hashes: np.ndarray):
        self.ids, self.hashes = ids, hashes

    def of(self, page: np.ndarray, tie: np.ndarray) -> np.ndarray:
        """The range of each row: how many bounds do not come after it."""
        low, high = np.searchsorted(self.ids, page, "left"), np.searchsorted(self.ids, page, "right")
        found = low.copy()
        for start in np.unique(low[high > low]):  # ids that a bound names
            rows = (low == start) & (high > low)
            found[rows] += np.searchsorted(self.hashes[start:high[rows][0]], tie[rows], "right")
        return found


def _shards(rows: DataFrame, shard_bytes: int, rows_per_shard: int = 100, most_rows: int = 1_000_000) -> Shards:
    """Shards cut at rows chosen by their hash: about 100 for each, and about a
    million in all at most."""
    size = rows.agg(F.count("*").alias("rows"), F.sum(F.octet_length("html")).alias("bytes")).first()
    shards = -(-(size["bytes"] or 0) // shard_bytes)
    if shards < 2:
        return Shards(np.empty(0, np.int64), np.empty(0, np.int64))
    every = max(1, size["rows"] // min(shards * rows_per_shard, most_rows))
    sample = rows.filter(F.pmod(F.xxhash64("place", "tie"), F.lit(every)) == 0).select("place", "tie").toArrow()
    pairs = np.array(sorted(set(zip(sample["place"].to_pylist(), sample["tie"].to_pylist()))), np.int64).reshape(-1, 2)
    bounds = pairs[np.unique(np.arange(1, shards) * len(pairs) // shards)] if len(pairs) else pairs
    return Shards(bounds[:, 0].copy(), bounds[:, 1].copy())


def write(pages: DataFrame, folder: str, shard_bytes: int = 128 << 20, file_bytes: int = 16 << 20, dedup_bytes: int = 1000,
          date: str = DATE) -> DataFrame:
    """Write `pages` (page_id, url, html) as archives to the new `folder`, and
    return the manifest."""
    pages = pages.select("page_id", text_or_empty(F.col("url")).alias("url"), text_or_empty(F.col("html")).alias("html"))
    pages = pages.withColumn("place", F.coalesce("page_id", F.lit(-(2**63)))).withColumn("tie", F.xxhash64("html", "url"))
    hashed = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    heads = (
        hashed.filter(F.octet_length("html") >= dedup_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    )
    shards = _shards(pages, shard_bytes)

    @F.pandas_udf("int")
    def shard_of(place: pd.Series, tie: pd.Series) -> pd.Series:
        return pd.Series(shards.of(place.to_numpy(), tie.to_numpy()), dtype="int32")

    is_copy = F.col("keeper").isNotNull() & ~F.col("keeper").eqNullSafe(F.col("page_id"))
    rows = (
        hashed.join(saved(heads, "repeated-payloads"), "digest", "left").withColumn("is_copy", is_copy)
        .withColumn("shard", shard_of("place", "tie")).select("shard", "page_id", "tie", "digest", "url", "html", "keeper", "is_copy")
        .repartitionById(len(shards.ids) + 1, "shard").sortWithinPartitions("shard", "page_id", "tie", "digest", "url")
    )

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disk, root = opened(folder)
        disk.create_dir(root, recursive=True)
        done, name, out, shard, number, size, count, digest = [], "", None, None, 0, 0, 0, None
        mine = f"tmp-{TaskContext.get().taskAttemptId()}"

        def close() -> None:
            if out is not None:
                out.close()
                disk.move(f"{root}/{name}.{mine}", f"{root}/{name}")
                done.append((name, count, size, digest.hexdigest()))

        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard or size >= file_bytes:
                    close()
                    number = number + 1 if row["shard"] == shard else 0
                    shard, size, count, digest = row["shard"], 0, 0, hashlib.sha256()
                    name = f"pages-{shard:07d}-{number:05d}.warc.gz"
                    out = disk.open_output_stream(f"{root}/{name}.{mine}", compression=None)
                member = gzip.compress(record(row["page_id"], row["url"], row["html"].encode("utf-8", "surrogatepass"), row["digest"],
                                              row["keeper"], row["is_copy"], date), 6, mtime=0)
                out.write(member)
                digest.update(member)
                size, count = size + len(member), count + 1
        close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=["file", "records", "bytes", "sha256"])

    path = f"{folder}/manifest"
    rows.mapInArrow(store, MANIFEST).write.parquet(path)
    return pages.sparkSession.read.schema(MANIFEST).parquet(path)


def members(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header, block) of each record in an open archive."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while line := archive.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record begins with {line[:40]!r}")
            head = {}
            while (line := archive.readline().rstrip(b"\r\n")):
                key, _, value = line.decode().partition(":")
                head[key.lower()] = value.strip()
            block = archive.read(int(head["content-length"]))
            archive.read(4)
            yield head, block


def read(spark: SparkSession, folder: str, payloads: bool = True, task_bytes: int = 64 << 20) -> DataFrame:
    """The records of the archives that the manifest in `folder` lists.

    Each digest is checked against the stored bytes. A copy has no payload of
    its own; its size and digest are those of the page it refers to. Without
    `payloads` that column is NULL. A task reads about `task_bytes` of archives,
    or less if there are cores to spare."""
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
                        "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()})

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disk, root = opened(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with disk.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for head, block in members(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = head["warc-payload-digest"].removeprefix("sha1:")
                        whole = head["warc-type"] == "response"
                        if f"sha1:{hashlib.sha1(block).hexdigest()}" != head["warc-block-digest"] or whole and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{name}: digest of {head['warc-record-id']} differs")
                        size = len(payload) if whole else int(http.rpartition(b"Content-Length: ")[2])
                        rows.append((_page_id(head["warc-record-id"]), head["warc-target-uri"], size, digest, head["warc-type"],
                                     None if whole else _page_id(head["warc-refers-to"]), payload if payloads and whole else None))
                        held += len(payload)
                        if held > 32 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    size = files.agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes")).first()
    tasks = min(size["files"], max((size["bytes"] or 0) // task_bytes, spark.sparkContext.defaultParallelism))
    return files.select("file").repartitionByRange(max(1, tasks), "file").mapInArrow(parse, RECORD)
