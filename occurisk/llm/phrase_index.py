"""Benchmark decontamination with an FM-index for each shard of the documents.

`build` cuts the documents into shards and stores one index row for each: the
Burrows-Wheeler transform of the shard's terms as a wavelet matrix, every
sixteenth suffix position and the vocabulary. The index does not depend on any
test set and can be searched again. `find` searches it for all runs of `size`
terms of the test items, by backward search with the matrix's ranks, locates
the occurrences from the sampled positions and merges them into spans. Test
items go to the tasks in blocks of bounded size. `cut` removes the spans.

Odd rows: a text that is NULL or has no terms has no spans. Documents are kept
apart whatever their ids. An item of fewer than `size` terms is one phrase, and
one without terms is never found. Items that share an id are listed once; an
item without id marks its spans but is not listed. Empty tables give empty
results or documents without spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

from occurisk.llm.packing import gather, pack, text_blocks, unpack
from occurisk.llm.terms import in_blocks, number_terms, term_bounds
from occurisk.session import saved

SAMPLE = 16  # one suffix position in so many is stored
END, GAP, FIRST = 0, 1, 2  # symbols: end of the shard, end of a text, first term
PARTS = {"ends": np.uint32, "text_of": np.uint32, "counts": np.uint32, "levels": np.uint64, "marks": np.uint64, "samples": np.uint32}
SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of `text` in order. Its last symbol must
    be smaller than all others. Suffixes are sorted by their first symbols, then
    by twice as many each time, as long as some are equal."""
    n, bits = len(text), max(1, int(text.max()).bit_length())
    reach = max(1, 62 // bits)
    padded = np.concatenate((text, np.zeros(reach, text.dtype)))
    key = np.zeros(n, np.int64)
    for i in range(reach):
        key = key << bits | padded[i:i + n]
    order = np.argsort(key)
    key, slots = key[order], np.arange(n)
    rank = np.empty(n, np.int64)
    at = order
    while True:
        new = np.concatenate(([True], key[1:] != key[:-1], [True]))
        rank[at] = slots[np.maximum.accumulate(np.where(new[:-1], np.arange(len(at)), 0))]
        slots = slots[~(new[:-1] & new[1:])]
        if not len(slots):
            return order
        at = order[slots]
        after = np.where(at + reach < n, rank[np.minimum(at + reach, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + after
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[slots] = at
        reach *= 2


class BitRanks:
    """A bit vector that counts the ones before a position."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    @staticmethod
    def words_of(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits, bitorder="little")
        return np.concatenate((packed, np.zeros(8 - len(packed) % 8, np.uint8))).view(np.uint64)

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)

    def bit(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)


class PhraseIndex:
    """The FM-index of one shard: `counts` of each symbol, `levels` of the
    wavelet matrix of the transformed text from the highest bit down, and the
    sampled positions of the rows with a mark."""

    def __init__(self, counts: np.ndarray, levels: np.ndarray, marks: np.ndarray, samples: np.ndarray):
        counts = counts.astype(np.int64)
        self.length = int(counts.sum())
        self.bits = max(1, (len(counts) - 1).bit_length())
        self.levels = [BitRanks(x) for x in levels.reshape(self.bits, -1)]
        self.zeros = [self.length - int(x.ones(np.array([self.length]))[0]) for x in self.levels]
        self.marks, self.samples = BitRanks(marks), samples
        # The last level holds equal symbols together, ordered by their reversed bits.
        turned, symbols = np.zeros(len(counts), np.int64), np.arange(len(counts))
        for i in range(self.bits):
            turned |= (symbols >> i & 1) << (self.bits - 1 - i)
        by = np.argsort(turned)
        last = np.empty(len(counts), np.int64)
        last[by] = np.cumsum(counts[by]) - counts[by]
        self.shift = np.cumsum(counts) - counts - last

    @staticmethod
    def columns(text: np.ndarray) -> dict[str, np.ndarray]:
        order = sort_suffixes(text)
        symbols, counts = text[order - 1], np.bincount(text)
        levels = []
        for level in reversed(range(max(1, (len(counts) - 1).bit_length()))):
            bit = (symbols >> level & 1).astype(bool)
            levels.append(BitRanks.words_of(bit))
            symbols = np.concatenate((symbols[~bit], symbols[bit]))
        sampled = order % SAMPLE == 0
        return {"counts": counts.astype(np.uint32), "levels": np.concatenate(levels), "marks": BitRanks.words_of(sampled),
                "samples": (order[sampled] // SAMPLE).astype(np.uint32)}

    def extend(self, rows: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """How many suffixes come before those that start with `symbol`,
        followed by what stands at `rows`."""
        at = rows
        for level, (ranks, zeros) in enumerate(zip(self.levels, self.zeros)):
            ones = ranks.ones(at)
            at = np.where(symbol >> (self.bits - 1 - level) & 1, zeros + ones, at - ones)
        return at + self.shift[symbol]

    def step_back(self, rows: np.ndarray) -> np.ndarray:
        """The row of each suffix that starts one symbol earlier."""
        at, symbol = rows, np.zeros(len(rows), np.int64)
        for ranks, zeros in zip(self.levels, self.zeros):
            bit, ones = ranks.bit(at), ranks.ones(at)
            symbol = symbol << 1 | bit
            at = np.where(bit, zeros + ones, at - ones)
        return at + self.shift[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row of each phrase and the row after its last. Phrases stand
        at the right of their rows, after -1."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.length)
        for symbol in phrases.T[::-1]:
            live = np.flatnonzero((symbol >= 0) & (low < high))
            both = self.extend(np.concatenate((low[live], high[live])), np.tile(symbol[live], 2))
            low[live], high[live] = both[:len(live)], both[len(live):]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of the suffix at each row."""
        found, open_, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_):
            marked = self.marks.bit(rows).astype(bool)
            found[open_[marked]] = self.samples[self.marks.ones(rows[marked])].astype(np.int64) * SAMPLE + steps
            open_, rows, steps = open_[~marked], self.step_back(rows[~marked]), steps + 1
        return found


def build(docs: DataFrame, keep: Sequence[str] = ("doc_id",), block_chars: int = 16_000_000) -> DataFrame:
    """The stored index of `docs` by their `text`, one row for each shard of
    about `block_chars` characters. `keep` names the columns that `find`
    returns. Equal texts of a shard are indexed once."""
    kept = T.StructType([docs.schema[c] for c in keep])
    types = T.StructType([T.StructField("shard", T.LongType()), T.StructField("docs", T.ArrayType(kept)),
                          *(T.StructField(c, T.BinaryType()) for c in ("words", *PARTS))])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, block in enumerate(text_blocks(batches, block_chars)):
            distinct = block["text"].combine_chunks().fill_null("").dictionary_encode()
            numbers, ends, vocabulary = number_terms(distinct.dictionary)
            sizes = np.diff(ends, prepend=0)
            text = np.full(len(numbers) + len(ends) + 1, GAP, np.int64)
            text[np.arange(len(numbers)) + np.repeat(np.arange(len(ends)), sizes)] = numbers.astype(np.int64) + FIRST
            text[-1] = END
            parts = PhraseIndex.columns(text) | {"ends": ends, "text_of": distinct.indices.to_numpy()}
            columns = [block[f"_{i}"].combine_chunks() for i in range(len(keep))]
            rows = pa.StructArray.from_arrays(columns, names=list(keep))
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([(TaskContext.get().partitionId() << 32) + n], pa.int64()),
                "docs": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                "words": pa.array([b" ".join(vocabulary.to_pylist())], pa.binary()),
                **{c: pa.array([pack(parts[c].astype(t))], pa.binary()) for c, t in PARTS.items()}})

    columns = [F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(keep)]
    return saved(docs.select("text", *columns).mapInArrow(index, types), "phrase-index")


class Phrases:
    """The distinct runs of `size` terms of some items, each as a row of
    positions in their vocabulary after -1, and the items that hold each."""

    def __init__(self, items: list[Row], size: int):
        numbers, ends, self.vocabulary = number_terms(pa.array([item["text"] for item in items], pa.string()))
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        runs = np.where(ends > starts, np.maximum(ends - starts - size, 0) + 1, 0)
        item = np.repeat(np.arange(len(items)), runs)
        last = np.minimum(starts + size, ends)[item] + np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        at = last[:, None] - np.arange(size, 0, -1)
        rows = np.where(at >= starts[item][:, None], numbers[np.maximum(at, 0)] if len(numbers) else -1, -1)
        self.rows, which = np.unique(rows, axis=0, return_inverse=True)
        by = np.argsort(which, kind="stable")
        self.items, self.ends = item[by], np.cumsum(np.bincount(which, minlength=len(self.rows)))
        self.sizes = (self.rows >= 0).sum(axis=1)


def _lists(groups: np.ndarray, count: int, values: pa.Array) -> pa.Array:
    """`values`, sorted by their group number, as one list for each group."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(groups, np.arange(count + 1)), pa.int32()), values)


def _hits(part: dict, phrases: Phrases, ids: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Merged spans and found items of each text of a shard."""
    index = PhraseIndex(*(part[c] for c in ("counts", "levels", "marks", "samples")))
    words = pa.array(part["words"].split(b" "), pa.large_binary())
    symbol = np.append(pc.index_in(phrases.vocabulary, value_set=words).fill_null(-9).to_numpy() + FIRST, -1)
    rows = symbol[phrases.rows]  # -1 stays -1; a term that the shard lacks gives less
    known = np.flatnonzero((rows >= -1).all(axis=1))
    low, high = index.search(rows[known])
    times = high - low
    phrase = np.repeat(known, times)
    at = index.locate(np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum()))
    order = np.argsort(at)
    at, phrase = at[order], phrase[order]
    count = len(part["ends"])
    begins = np.concatenate(([0], part["ends"][:-1])).astype(np.int64) + np.arange(count)
    text = np.searchsorted(begins, at, side="right") - 1
    reach = np.maximum.accumulate(at + phrases.sizes[phrase])
    new = np.concatenate(([True], at[1:] > reach[:-1]))[:len(at)]
    final = np.concatenate((new[1:], [True]))[:len(at)]
    spans = pa.StructArray.from_arrays(
        [pa.array((x - begins[text[new]]).astype(np.int32)) for x in (at[new], reach[final])], names=["start", "end"])
    pairs = np.unique(text * len(phrases.rows) + phrase)
    text_of, phrase = np.divmod(pairs, max(1, len(phrases.rows)))
    item, each = gather(phrases.items, phrases.ends, phrase)
    pairs = np.unique(np.repeat(text_of, each) * len(ids) + item)
    found = ids.take(pa.array(pairs % max(1, len(ids))))
    named = found.is_valid().to_numpy(zero_copy_only=False)
    return _lists(text[new], count, spans), _lists(pairs[named] // max(1, len(ids)), count, found.filter(pa.array(named)))


def find(index: DataFrame, items: DataFrame, size: int = 10, block_bytes: int = 8_000_000) -> DataFrame:
    """For each indexed document its kept columns, n_words, the spans of terms
    [start, end) that lie in a phrase of `items` (item_id, text), merged and in
    order, and the ids of the items found in it.

    The items are searched in blocks of about `block_bytes`, so neither the
    driver nor a task holds more of them at once."""
    items = saved(items.select("item_id", "text").filter("text is not null").distinct(), "test-items")
    kept = index.schema["docs"].dataType.elementType.fields
    id_type = items.schema["item_id"].dataType
    types = T.StructType([T.StructField("_shard", T.LongType()), T.StructField("_row", T.IntegerType()), *kept,
                          T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(SPAN)),
                          T.StructField("items", T.ArrayType(id_type))])
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    parts = []
    for rows in in_blocks(items, "text", blocks):
        shared = index.sparkSession.sparkContext.broadcast((Phrases(rows, size), pa.array([r["item_id"] for r in rows], to_arrow_type(id_type))))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    part = {c: unpack(row[c].as_py(), t) for c, t in PARTS.items()} | {"words": row["words"].as_py()}
                    spans, found = _hits(part, *shared.value)
                    text_of, docs = pa.array(part["text_of"]), row["docs"].values
                    sizes = np.diff(part["ends"].astype(np.int64), prepend=0)[part["text_of"]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(docs), row["shard"].as_py())), pa.array(np.arange(len(docs), dtype=np.int32)), *docs.flatten(),
                         pa.array(sizes), spans.take(text_of), found.take(text_of)], names=types.names)

        part = index.mapInArrow(search, types)
        parts.append(part if blocks == 1 else saved(part, "phrases-found"))
        del rows
    found = reduce(DataFrame.union, parts)
    if blocks > 1:
        found = found.groupBy("_shard", "_row").agg(
            *[F.first(f"`{f.name}`").alias(f.name) for f in kept], F.first("n_words").alias("n_words"),
            merged_spans(F.flatten(F.collect_list("spans"))).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return found.drop("_shard", "_row")


def merged_spans(spans: Column) -> Column:
    """Spans in order, with those that touch or overlap made one."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = F.when(F.size(done) > 0, F.get(done, F.size(done) - 1)["end"] >= span["start"]).otherwise(False)
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(T.ArrayType(SPAN)), add)


def cut(found: DataFrame) -> DataFrame:
    """`found` with the terms of its spans, and all between them, taken out of
    its `text`. The index must have kept `text`."""
    def keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                text = text.as_py()
                if len(spans.values):
                    data = text.encode()
                    _, starts, stops = term_bounds(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
                    first, last = (spans.values.field(c).to_numpy() for c in ("start", "end"))
                    text = b"".join(data[a:b] for a, b in zip([0, *stops[last - 1]], [*starts[first], len(data)])).decode()
                texts.append(text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return found.mapInArrow(keep_rest, found.schema)
