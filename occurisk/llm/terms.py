"""Terms as search and test-set matching count them: runs of ASCII letters and
digits and of all characters beyond ASCII, with A to Z lower-cased."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, functions as F

from occurisk.llm.words import ascii_lower, text_or_empty

TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # in lower-cased text


def _fold_table() -> np.ndarray:
    """For each byte of UTF-8 text its lower-case form, or 0 outside terms."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    inside = np.zeros(256, bool)
    inside[0x80:] = inside[ord("0"):ord("9") + 1] = inside[ord("A"):ord("Z") + 1] = inside[ord("a"):ord("z") + 1] = True
    return np.where(inside, table, 0).astype(np.uint8)


FOLD = _fold_table()


def term_list(text: Column) -> Column:
    """The terms of a text in order; none for NULL."""
    return F.regexp_extract_all(ascii_lower(text_or_empty(text)), F.lit(TERM), F.lit(0))


def term_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(folded, starts, stops) of UTF-8 bytes: the bytes in lower case with 0
    outside terms, and each term's first byte and the byte after its last. Text
    i lies between bounds[i] and bounds[i + 1]; a term ends with its text."""
    folded = np.frombuffer(data.tobytes().translate(FOLD.tobytes()), np.uint8)
    inside = np.concatenate(([False], folded != 0, [False]))
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    stops = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    return folded, starts, stops


def number_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(numbers, ends, vocabulary): the terms of all texts in order, as
    positions in the vocabulary; text i ends before ends[i]. NULL has no terms."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.empty(0, np.int32), np.empty(0, np.int64), pa.array([], pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    folded, starts, stops = term_bounds(data, bounds - bounds[0])
    offsets = np.concatenate(([0], np.cumsum(stops - starts)))
    terms = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(folded[folded != 0])])
    coded = terms.dictionary_encode()
    return coded.indices.to_numpy(), np.searchsorted(starts, bounds[1:] - bounds[0]), coded.dictionary


def in_blocks(table: DataFrame, key: str, blocks: int) -> Iterator[list[Row]]:
    """The rows of `table` in `blocks` lists, dealt by `key`. The caller picks
    a number that bounds what the driver and the tasks hold of it at once."""
    dealt = table.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    for block in range(blocks):
        yield dealt.filter(F.col("_block") == block).drop("_block").collect()
