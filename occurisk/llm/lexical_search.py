"""Ranked lexical search with Block-Max MaxScore in each shard.

`build` stores an inverted index of the documents, one row for each shard. A
posting list is cut where the shard's documents pass a multiple of 256; for each
such block the index keeps the greatest count of the term and the length of the
shortest document, which bound every score in it whatever the corpus grows to.
`search` gets the statistics of the wanted terms from all shards, then walks
each shard's blocks from the greatest sum of bounds down. Lists whose greatest
bounds together stay below the kth score are not essential: they are opened only
for documents that the others found and that their block bounds let reach the
kth score. The kth scores carry over between the shards of a task, and the best
of all tasks are merged.

Odd rows: documents without terms are not counted, and those without id take no
part; documents that share an id are ranked apart. Items that share an id are
one item with the terms of all of them; items without terms find nothing. An
empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window as W, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

from occurisk.llm.packing import gather, pack, text_blocks, unpack
from occurisk.llm.terms import in_blocks, number_terms, term_list
from occurisk.session import saved

BLOCK = 256  # documents
SHARD_DOCS = 1 << 16
MANY = 255  # counts from here on stand in a list of their own
PARTS = {
    "ids": np.int64, "lengths": np.uint32,  # of each document
    "list_ends": np.uint32,  # of each term, in blocks
    "at": np.uint8, "ends": np.uint32, "most": np.uint32, "shortest": np.uint32,  # of each block
    "docs": np.uint8, "times": np.uint8,  # of each posting
    "many": np.uint32, "many_times": np.uint32,  # postings with MANY or more
}


def _index(ids: np.ndarray, texts: pa.Array) -> tuple[dict[str, np.ndarray], pa.Array]:
    """The parts of a shard's index, and its vocabulary."""
    numbers, text_ends, vocabulary = number_terms(texts)
    lengths = np.diff(text_ends, prepend=0)
    doc = np.repeat(np.arange(len(ids)), lengths)
    key = np.sort(numbers.astype(np.int64) * SHARD_DOCS + doc)
    first = np.flatnonzero(np.diff(key, prepend=-1))
    times = np.diff(first, append=len(key))
    term, doc = np.divmod(key[first], SHARD_DOCS)
    block = np.flatnonzero(np.diff(key[first] // BLOCK, prepend=-1))
    over = np.flatnonzero(times >= MANY)
    return {
        "ids": ids, "lengths": lengths,
        "list_ends": np.searchsorted(term[block], np.arange(len(vocabulary)), side="right"),
        "at": doc[block] // BLOCK, "ends": np.append(block[1:], len(first))[:len(block)],
        "most": np.maximum.reduceat(times, block) if len(block) else block,
        "shortest": np.minimum.reduceat(lengths[doc], block) if len(block) else block,
        "docs": doc % BLOCK, "times": np.minimum(times, MANY), "many": over, "many_times": times[over],
    }, vocabulary


def build(docs: DataFrame, block_chars: int = 16_000_000) -> DataFrame:
    """The stored index of `docs` (doc_id long, text), one row for each shard
    of about `block_chars` characters and at most 65,536 documents."""
    types = T.StructType([T.StructField("n_docs", T.LongType()), T.StructField("n_terms", T.LongType()),
                          *(T.StructField(c, T.BinaryType()) for c in ("words", *PARTS))])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_chars):
            for start in range(0, len(block), SHARD_DOCS):
                part = block.slice(start, SHARD_DOCS)
                parts, vocabulary = _index(part["doc_id"].to_numpy(), part["text"].combine_chunks())
                yield pa.RecordBatch.from_pydict({
                    "n_docs": pa.array([int(np.count_nonzero(parts["lengths"]))], pa.int64()),
                    "n_terms": pa.array([int(parts["lengths"].sum())], pa.int64()),
                    "words": pa.array([b" ".join(vocabulary.to_pylist())], pa.binary()),
                    **{c: pa.array([pack(parts[c].astype(t))], pa.binary()) for c, t in PARTS.items()}})

    return saved(docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(index, types), "term-index")


class Best:
    """The k best documents of an item so far. `floor` is the least score that
    can still enter."""

    def __init__(self, k: int):
        self.k, self.floor = k, 1
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate((self.ids, ids)), np.concatenate((self.scores, scores))
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.floor = max(1, int(self.scores[-1]))


class Shard:
    """One shard's index, opened for some terms with their weights."""

    def __init__(self, part: dict, terms: pa.Array, weights: np.ndarray, n_docs: int, n_terms: int):
        self.part, self.n_docs, self.n_terms = part, n_docs, n_terms
        self.starts = np.concatenate(([0], part["ends"]))
        found = pc.index_in(terms, value_set=pa.array(part["words"].split(b" "), pa.large_binary()))
        wanted = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
        blocks, sizes = gather(np.arange(len(part["at"])), part["list_ends"].astype(np.int64), found.drop_null().to_numpy())
        self.row = np.full(len(terms), -1)  # of each term in the two tables below
        self.row[wanted] = np.arange(len(wanted))
        self.weights = weights[wanted]
        shape, place = (len(wanted), -(-len(part["ids"]) // BLOCK)), (np.repeat(np.arange(len(wanted)), sizes), part["at"][blocks])
        self.block = np.full(shape, -1)
        self.block[place] = blocks
        self.bound = np.zeros(shape, np.int64)
        self.bound[place] = self.scores(place[0], part["most"][blocks].astype(np.int64), part["shortest"][blocks])
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def scores(self, row: np.ndarray | int, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        size = 10 + 90 * lengths.astype(np.int64) * self.n_docs // self.n_terms  # 100 for a document of mean length
        return self.weights[row] * (1_000_000_000 * times // (1000 * times + 8 * size))

    def open(self, row: int, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block, from its first on, and their scores."""
        block = self.block[row, at]
        if block not in self.opened:
            part = slice(self.starts[block], self.starts[block + 1])
            docs, times = self.part["docs"][part], self.part["times"][part].astype(np.int64)
            over = np.flatnonzero(times == MANY)
            times[over] = self.part["many_times"][np.searchsorted(self.part["many"], over + part.start)]
            self.opened[block] = docs, self.scores(row, times, self.part["lengths"][at * BLOCK + docs.astype(np.int64)])
        return self.opened[block]

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Offer `best` the documents that may enter it."""
        rows = self.row[terms]
        rows = rows[rows >= 0]
        bound = self.bound[rows]
        rows = rows[np.argsort(bound.max(axis=1, initial=0))]
        bound = self.bound[rows]
        reach, total = np.cumsum(bound.max(axis=1, initial=0)), bound.sum(axis=0)
        for at in np.argsort(-total):
            if total[at] < best.floor:
                return
            essential = int(np.searchsorted(reach, best.floor))  # the first list that documents are taken from
            score = np.zeros(BLOCK, np.int64)
            for i in range(essential, len(rows)):
                if bound[i, at]:
                    docs, scores = self.open(rows[i], at)
                    score[docs] += scores
            docs, rest = np.flatnonzero(score), int(bound[:essential, at].sum())
            docs = docs[score[docs] + rest >= best.floor]
            for i in np.argsort(-bound[:essential, at]):
                if not len(docs) or not bound[i, at]:
                    break
                others, scores = self.open(rows[i], at)
                score[others] += scores
                rest -= int(bound[i, at])
                docs = docs[score[docs] + rest >= best.floor]
            if len(docs):
                best.add(self.part["ids"][at * BLOCK + docs], score[docs])


def _opened(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[dict]:
    for batch in batches:
        for row in batch.to_struct_array():
            yield {"words": row["words"].as_py()} | {c: unpack(row[c].as_py(), PARTS[c]) for c in names}


def weigh(index: DataFrame, terms: pa.Array, n_docs: int) -> np.ndarray:
    """The weight of each term by the number of documents that hold it."""
    shared = index.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value), np.int64)
        for part in _opened(batches, "list_ends", "ends"):
            found = pc.index_in(shared.value, value_set=pa.array(part["words"].split(b" "), pa.large_binary()))
            ends = np.concatenate(([0], part["ends"]))[np.concatenate(([0], part["list_ends"]))]
            held[found.is_valid().to_numpy(zero_copy_only=False)] += np.diff(ends)[found.drop_null().to_numpy()]
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], names=["term", "docs"])

    weights = np.zeros(len(terms), np.int64)
    counts = index.select("words", "list_ends", "ends").mapInArrow(count, "term long, docs long")
    for term, docs in counts.groupBy("term").agg(F.sum("docs")).collect():  # one row for each of `terms` at most
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * docs + 1)))
    return weights


def search(index: DataFrame, items: DataFrame, k: int = 10, block_terms: int = 100_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents with the highest scores
    above 0 for each of `items` (item_id, text), ties to smaller ids.

    A term counts once for an item. Its weight falls with the number of
    documents that hold it, and its score rises with its count in a document,
    less so in long ones. Items are searched in blocks with about `block_terms`
    terms, so neither the driver nor a task holds more of them at once."""
    spark = index.sparkSession
    terms = saved(items.select("item_id", F.explode(term_list(F.col("text"))).alias("term")).distinct(), "item-terms")
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    types = T.StructType([terms.schema["item_id"], T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    blocks = max(1, -(-terms.count() // block_terms))
    parts = []
    for rows in in_blocks(terms, "item_id", blocks):
        coded = pa.array([row["term"].encode() for row in rows], pa.large_binary()).dictionary_encode()
        held: dict = {}
        for row, term in zip(rows, coded.indices.to_pylist()):
            held.setdefault(row["item_id"], []).append(term)
        weights = weigh(index, coded.dictionary, n_docs or 0)
        shared = spark.sparkContext.broadcast((coded.dictionary, weights, [np.array(x) for x in held.values()],
                                               pa.array(list(held), to_arrow_type(types[0].dataType))))

        def rank(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            wanted, weights, terms_of, ids = shared.value
            best = [Best(k) for _ in terms_of]
            for part in _opened(batches, *PARTS):
                shard = Shard(part, wanted, weights, n_docs, n_terms)
                for item_terms, found in zip(terms_of, best):
                    shard.search(item_terms, found)
            each = np.array([len(x.ids) for x in best], np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(np.repeat(np.arange(len(best)), each))),
                 *(pa.array(np.concatenate([np.empty(0, np.int64), *(getattr(x, c) for x in best)])) for c in ("ids", "scores"))],
                names=types.names)

        part = index.mapInArrow(rank, types)
        parts.append(part if blocks == 1 else saved(part, "terms-found"))
    order = F.row_number().over(W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.union, parts).withColumn("rank", order).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
