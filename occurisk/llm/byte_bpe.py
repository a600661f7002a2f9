"""Byte-level BPE over a whole corpus, encoding each distinct word once.

Texts are split into pre-tokens. A block, some tens of megabytes of texts, keeps each
of its distinct pre-tokens once and every text as a list of positions in that
vocabulary. The vocabularies are shuffled by word, so that all blocks' copies
of a word meet in one task, which encodes it once; the ids go back to the
blocks, where each text is reassembled by position. A frequent word costs one
row per block however often it occurs. Decoding joins the ids with the table of
token bytes, which the vocabulary bounds.

Odd rows: a NULL text is empty and has no tokens. Rows are kept apart whatever
their ids, so repeated or NULL ids do no harm. An empty table gives an empty
result. The input must come in the same row order when a lost task is run
again, as a stored table does.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from occurisk.llm.packing import gather, pack, squeeze, stretch, text_blocks, tidied, typed_rows, unpack, word_buckets

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same pieces of a text that is all ASCII, for the standard library's faster engine.
ASCII_PATTERN = r" ?[A-Za-z]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
WHOLE = r"(?s:.+)"  # a pre-token is encoded as one piece
MOST_IDS = 1_000_000  # in a batch that a task returns
PARTS = "_block long, _bucket int, _texts binary, _slots binary, _sizes binary, _data binary"
PARTS_ARROW = {"_block": pa.int64(), "_bucket": pa.int32(), "_texts": pa.binary(), "_slots": pa.binary(), "_sizes": pa.binary(),
               "_data": pa.binary()}


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def load_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file in `folder`, by default the
    folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encode(docs: DataFrame, ranks: dict[bytes, int], keep: Sequence[str] = ("doc_id",), block_chars: int = 48_000_000) -> DataFrame:
    """The columns `keep` and ids, the token ids of each row's `text`."""
    spark = docs.sparkSession
    keep = list(keep)
    kept = [T.StructField(f"_keep{i}", docs.schema[c].dataType) for i, c in enumerate(keep)]
    parts = T.StructType([*T.StructType.fromDDL(PARTS), *kept])
    names = [f.name for f in parts]
    buckets = word_buckets(docs)
    shared = spark.sparkContext.broadcast(ranks)

    @tidied
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, block in enumerate(text_blocks(batches, block_chars), first):
            yield from split_block(number, block)
            del block  # before the next is read

    def split_block(number: int, block: pa.Table) -> Iterator[pa.RecordBatch]:
        any_text, ascii_text = regex.compile(PATTERN), re.compile(ASCII_PATTERN)

        def pieces(text: str) -> list[str]:
            return (ascii_text if text.isascii() else any_text).findall(text)

        slots = Numbers()
        texts = [np.array([slots[w] for w in pieces(x.as_py() or "")], np.uint32) for x in block.column("text")]
        uses = np.zeros(len(slots), np.int64)
        for i in range(0, len(texts), 500):  # counting widens the numbers
            uses += np.bincount(np.concatenate(texts[i:i + 500]), minlength=len(slots))
        place = np.empty(len(slots), np.uint32)
        place[np.argsort(-uses, kind="stable")] = np.arange(len(slots), dtype=np.uint32)  # frequent words get small numbers
        carried = {c: block.column(c).combine_chunks() for c in block.column_names if c != "text"}
        types = pa.schema({**PARTS_ARROW, **{c: column.type for c, column in carried.items()}})
        rows = len(texts)
        yield typed_rows(types, rows, _block=pa.array([number] * rows, pa.int64()),
                    _bucket=pa.array(np.arange(rows) % buckets, pa.int32()),
                    _texts=pa.array([pack(place[t]) for t in texts], pa.binary()),
                    **carried)
        words = [w.encode("utf-8", "surrogatepass") for w in slots]
        of = np.array([zlib.crc32(w) % buckets for w in words], np.int64)
        order = np.argsort(of, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(of[order])) + 1) if words else []:
            part = part[np.argsort(place[part])]
            mine, mine_at = [words[i] for i in part], place[part]
            yield typed_rows(types, 1, _block=pa.array([number], pa.int64()), _bucket=pa.array([int(of[part[0]])], pa.int32()),
                        _slots=pa.array([pack(np.diff(mine_at, prepend=np.uint32(0)))], pa.binary()),
                        _sizes=pa.array([pack(np.array([len(w) for w in mine], np.uint32))], pa.binary()),
                        _data=pa.array([squeeze(b"".join(mine))], pa.binary()))

    @tidied
    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("corpus", pat_str=WHOLE, mergeable_ranks=shared.value, special_tokens={})
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            sizes, data = [], []
            for lengths, text in zip(batch.column("_sizes"), batch.column("_data")):
                if not lengths.is_valid:
                    sizes.append(None), data.append(None)
                    continue
                ends = np.cumsum(unpack(lengths.as_py())).tolist()
                text, found = stretch(text.as_py()), []
                for start, end in zip([0, *ends], ends):
                    word = text[start:end]
                    if word not in known:
                        known[word] = coder.encode_ordinary(word.decode("utf-8", "surrogatepass"))
                    found.append(known[word])
                sizes.append(pack(np.array([len(x) for x in found], np.uint32)))
                data.append(pack(np.array([i for x in found for i in x], np.uint32)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(sizes, pa.binary()) if c == "_sizes" else pa.array(data, pa.binary()) if c == "_data" else batch.column(c) for c in names],
                names=names)

    @tidied
    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from texts_of_block(pa.Table.from_batches(batches), keep)

    result = T.StructType([*(docs.schema[c] for c in keep), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return (
        docs.select("text", *[F.col(f"`{c}`").alias(f"_keep{i}") for i, c in enumerate(keep)]).mapInArrow(split, parts)
        .repartition(buckets, "_bucket").mapInArrow(encode_words, parts)
        .groupBy("_block").applyInArrow(reassemble, result)
    )


def texts_of_block(block: pa.Table, keep: Sequence[str], most: int = MOST_IDS) -> Iterator[pa.RecordBatch]:
    """The columns `keep` and ids of a block's texts, in batches that end once
    they hold `most` ids, as all ids of a block take several times its size."""
    chunks = block.filter(pc.is_valid(block["_sizes"]))
    texts = block.filter(pc.is_valid(block["_texts"]))
    joined = lambda c: np.concatenate([np.empty(0, np.uint32), *(unpack(x.as_py()) for x in chunks[c])])
    slots = np.concatenate([np.empty(0, np.uint32), *(np.cumsum(unpack(x.as_py()), dtype=np.uint32) for x in chunks["_slots"])])
    sizes, ids = joined("_sizes").astype(np.int64), joined("_data")
    ends = np.cumsum(sizes)
    run = np.empty(len(slots), np.int64)
    run[slots] = np.arange(len(slots))
    start, ids_of, held = 0, [], 0
    for end, text in enumerate(texts["_texts"], 1):
        ids_of.append(gather(ids, ends, run[unpack(text.as_py())])[0].astype(np.int32))
        held += len(ids_of[-1])
        if held >= most or end == len(texts):
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids_of])))
            column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids_of), pa.int32()))
            kept = texts.slice(start, end - start)
            yield from pa.Table.from_arrays([*(kept[f"_keep{i}"] for i in range(len(keep))), column], names=[*keep, "ids"]).to_batches()
            start, ids_of, held = end, [], 0


def with_bytes(batch: pa.RecordBatch, flat: np.ndarray, ends: np.ndarray, most: int = MOST_IDS) -> Iterator[pa.RecordBatch]:
    """`batch` with decoded, in parts that end once they hold `most` ids. Token i
    of `flat` ends before ends[i]."""
    start, texts, held = 0, [], 0
    for end, ids in enumerate(batch.column("ids"), 1):
        texts.append(gather(flat, ends, ids.values.to_numpy())[0].tobytes() if ids.is_valid else None)
        held += len(ids.values) if ids.is_valid else 0
        if held >= most or end == len(batch):
            yield pa.RecordBatch.from_arrays([*batch.slice(start, end - start).columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])
            start, texts, held = end, [], 0


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`encoded` with decoded, the bytes that its `ids` stand for."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    @tidied
    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        flat, ends = np.frombuffer(b"".join(table), np.uint8), np.cumsum([len(t) for t in table])
        for batch in batches:
            yield from with_bytes(batch, flat, ends)

    return encoded.mapInArrow(join_bytes, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))
