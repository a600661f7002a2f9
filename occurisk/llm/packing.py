"""Blocks of texts, small binary forms for the arrays that travel between
tasks, lookups in arrays of runs, and the memory that tasks leave behind."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def tidied(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """`task`, which returns freed memory to the system when it ends. A Python
    worker outlives its tasks and would keep what the largest of them took."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # for what numpy has freed; only glibc has it
        if trim:
            trim(0)
    return run


def pack(values: np.ndarray) -> bytes:
    """A whole-number array as bytes: its length and item size, then its byte
    planes, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T if len(values) else values
    head = np.array([len(values), values.dtype.itemsize], np.uint32).tobytes()
    return head + squeeze(planes.tobytes())


def unpack(data: bytes, dtype=np.uint32) -> np.ndarray:
    n, item = (int(x) for x in np.frombuffer(data, np.uint32, 2))
    if not n:
        return np.empty(0, dtype)
    planes = np.frombuffer(stretch(data[8:]), np.uint8).reshape(item, n)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def squeeze(data: bytes) -> bytes:
    return np.uint64(len(data)).tobytes() + pa.compress(data, codec="zstd", asbytes=True)


def stretch(data: bytes) -> bytes:
    size = int(np.frombuffer(data, np.uint64, 1)[0])
    return pa.decompress(data[8:], decompressed_size=size, codec="zstd", asbytes=True)


def gather(flat: np.ndarray, ends: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs numbered `picks`, in that order. Run i of `flat` ends
    before ends[i]. Returns the joined values and each picked run's length. Only
    the picked runs are looked at, however many there are."""
    picks = picks.astype(np.int64)
    starts = np.where(picks > 0, ends[picks - 1], 0)
    sizes = ends[picks] - starts
    shift = starts - (np.cumsum(sizes) - sizes)
    return flat[np.arange(sizes.sum()) + np.repeat(shift, sizes)], sizes


def text_blocks(batches: Iterator[pa.RecordBatch], block_chars: int) -> Iterator[pa.Table]:
    """Rows in tables of about `block_chars` characters of text."""
    held, chars = [], 0
    for batch in batches:
        sizes = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in batch.column("text")], np.int64)
        start = 0
        for end in range(1, len(sizes) + 1):
            chars += int(sizes[end - 1])
            if chars >= block_chars:
                yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
                held, chars, start = [], 0, end
        if start < len(sizes):
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def typed_rows(types: pa.Schema, count: int, **columns: pa.Array) -> pa.RecordBatch:
    """A batch with these columns, and NULL in the others of `types`."""
    return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(count, f.type) for f in types], schema=types)


def word_buckets(docs: DataFrame, bucket_bytes: int = 256 << 20) -> int:
    """Into how many buckets to deal the words of `docs`: one for each
    `bucket_bytes` of text, so that a bucket fits a task however large the
    corpus is, and no fewer than the session's shuffle partitions."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // bucket_bytes))
