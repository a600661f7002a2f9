"""Similarity join of documents on word shingles, exact at its threshold.

Two documents link when the Jaccard similarity of their shingle sets reaches
`percent`. The join has four steps.

1. Equal sets become one. Sets too much of which no other set has are dropped:
   all shingles have one order, and linked sets have several of their first
   shingles in common. So only those first ones are compared, and most texts of
   a corpus end here.
2. Each set left is cut into segments by hash, one more than
   two linked sets can differ in, so linked sets share a whole segment. Sets
   that share one are neighbours, and only connected neighbours can link. A
   segment holds several shingles, and shingles that many texts of a sample
   share are left out of it where enough others remain, so a common passage
   does not make documents neighbours. The sample affects speed alone: linked
   sets share a segment whatever is left out.
3. Within a neighbourhood a T-occurrence search finds the links. An inverted
   list holds the sets with a shingle. DivideSkip merges a query's short lists
   with a heap and probes the long ones by bisection for the sets that came up,
   until the required overlap is reached or out of reach.
4. Links are joined into components.

The search looks for components, not for all pairs: it stops once all sets not
yet queried belong together. Neighbourhoods larger than a block are dealt to
several tasks; then one set of each local component is sent to the other blocks,
and at last each set outside the largest component, so that no link is lost.

Odd rows: a text that is NULL or has no word has an empty set and links with
nothing. Fewer words than a shingle needs count as one shingle. Rows without an
id link with equal texts only. Repeated rows fall into one component. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window as W, functions as F

from occurisk.llm.graph import components
from occurisk.llm.membership import with_keys, without_keys
from occurisk.llm.packing import tidied
from occurisk.llm.words import set_aside
from occurisk.session import saved

SETS = "doc_id long, n_shingles long, set_id long, least long, first array<long>"
SEGMENTS = "set_id long, segments array<long>"
LINKS = "a long, b long"
BLOCK_SHINGLES = 500_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    slots: dict[bytes, int] = {}
    words = [np.array([slots.setdefault(w, len(slots)) for w in (t or "").encode("utf-8", "surrogatepass").lower().split()], np.int64) for t in texts]
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in slots], np.uint64)
    for text in words:
        hashed, width = hashes[text], min(size, len(text))
        if not width:
            yield np.empty(0, np.uint64)
            continue
        shingles = np.full(len(text) - width + 1, width, np.uint64)
        for i in range(width):
            shingles = _mixed(shingles * MIX + hashed[i:len(text) - width + 1 + i])
        yield np.unique(shingles)


def set_id(shingles: np.ndarray) -> int:
    """One number for a set: 64 bits of its hash."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def without_common(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common) or not len(shingles):
        return shingles
    near = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)]
    return shingles[near != shingles]


def least_shared(size: int) -> int:
    """How many of their first shingles two linked sets share, the smaller of
    which has `size`."""
    return 1 + size // 10


def first_shingles(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """The first shingles of a set, those in `common` coming last. At most
    100 - `percent` % of a set may be missing from a linked one, so the first
    `least_shared` shingles that both have are among these."""
    size = len(shingles)
    length = size - -(-percent * size // 100) + least_shared(size) if size else 0
    rest = without_common(shingles, common)
    if len(rest) < length:
        rest = np.concatenate((rest, np.setdiff1d(shingles, rest, assume_unique=True)))
    return rest[:length]


class Segments:
    """Segment hashes that two sets share if they link.

    Sets are compared within classes of similar size; a set also appears in
    the next class if it can link into it. Linked sets differ in at most
    `apart` shingles, so of apart + spare + 1 segments more than `spare` agree.
    As long as one of the two sets has no more than `spare` empty segments, an
    agreeing one has content. A set with more of them is cut once more, another
    way, and so on until it has fewer; two such sets meet there. The first cuts
    leave out the sorted hashes in `common`."""

    def __init__(self, percent: int, common: np.ndarray = np.empty(0, np.uint64)):
        if not 70 <= percent <= 100:
            raise ValueError("percent must be from 70 to 100; sets less alike share no whole segment")
        self.percent, self.first, self.common = percent, [1], common

    def class_of(self, size: int) -> int:
        while self.first[-1] <= size:
            self.first.append(max(self.first[-1] + 1, self.first[-1] * 3 // 2))
        return bisect_left(self.first, size + 1) - 1

    def count(self, group: int, apart: int) -> int:
        """Segments for a class: enough that few sets, down to the smallest
        that can link into it, have too many empty ones."""
        smallest, count = self.first[group] * self.percent / 100, apart + 1
        for _ in range(8 if apart else 0):
            empty = count * np.exp(-smallest / count)
            count = apart + 1 + int(np.ceil(empty + 3 * np.sqrt(empty)))
        return count

    def of(self, shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        found, rest = [np.empty(0, np.uint64)], without_common(shingles, self.common)
        for group in range(self.class_of(size), self.class_of(size * 100 // self.percent) + 1) if size else ():
            apart = 2 * (self.first[group + 1] - 1) * (100 - self.percent) // (100 + self.percent)
            count, cut = self.count(group, apart), 0
            spare = count - apart - 1
            while True:
                used = rest if cut < 2 else shingles
                turned = np.sort(_mixed(used + np.uint64(cut))) if cut else used
                segment = ((turned >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
                starts = np.flatnonzero(np.concatenate(([True] * bool(len(segment)), segment[1:] != segment[:-1])))
                label = np.uint64((group << 40) + (cut << 32)) + segment[starts]
                if len(starts):
                    found.append(_mixed(np.add.reduceat(_mixed(turned), starts) + _mixed(label * MIX)))
                if count - len(starts) <= spare:
                    break
                cut += 1
        return np.concatenate(found)


def common_shingles(docs: DataFrame, size: int, sample_docs: int = 10_000, least: int = 5) -> np.ndarray:
    """Sorted hashes of the shingles that at least `least` of about
    `sample_docs` documents have. The sample bounds their number."""
    @tidied
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shingles in shingle_sets(batch.column("text").to_pylist(), size):
                yield pa.RecordBatch.from_arrays([pa.array(shingles.astype(np.int64))], names=["shingle"])

    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(2**53))
    sample = docs.filter(draw * docs.count() < sample_docs).select("text").mapInArrow(listed, "shingle long")
    found = sample.groupBy("shingle").count().filter(F.col("count") >= least).select("shingle").toArrow()
    return np.sort(found["shingle"].to_numpy().astype(np.uint64))


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values])))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.empty(0, np.uint64), *values]).astype(np.int64)))


def _describe(size: int, percent: int, common: np.ndarray):
    """The set of each text: its size and id, its first shingles, and how many of
    them another set must have to link."""
    @tidied
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                counts, ids, first = [], [], []
                for shingles in shingle_sets(part.column("text").to_pylist(), size):
                    counts.append(len(shingles))
                    ids.append(set_id(shingles) if len(shingles) else None)
                    first.append(first_shingles(shingles, percent, common))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.int64()),
                                                  pa.array([least_shared(-(-percent * n // 100)) for n in counts], pa.int64()), _lists(first)],
                                                 names=["doc_id", "n_shingles", "set_id", "least", "first"])
    return describe


def _cut(size: int, percent: int, common: np.ndarray):
    """The segments of the sets (set_id, text)."""
    @tidied
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Segments(percent, common)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                named = zip(part.column("set_id").to_pylist(), shingle_sets(part.column("text").to_pylist(), size))
                rows = [(i, cutter.of(s)) for i, s in named if set_id(s) == i]  # an id may have other texts too
                yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()), _lists([s for _, s in rows])],
                                                 names=["set_id", "segments"])
    return cut


class Lists:
    """Inverted lists of a block's sets, searched with DivideSkip."""

    def __init__(self, sets: list[np.ndarray], own: int, percent: int):
        """The first `own` of the sets are listed; the others only ask. What a
        single set has finds no other, and most shingles are such, so those
        have no list."""
        self.sizes, self.percent = [len(s) for s in sets], percent
        self.lists: dict[int, list[int]] = defaultdict(list)
        shingles, times = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
        shared = shingles[times > 1]
        for i, mine in enumerate(sets[:own]):
            for x in np.intersect1d(mine, shared, assume_unique=True).tolist():
                self.lists[x].append(i)

    def search(self, query: np.ndarray, known) -> Iterator[int]:
        """Sets similar to `query`, without those for which known(i) holds."""
        lists = sorted((self.lists.get(x, ()) for x in query.tolist()), key=len)
        least = -(-self.percent * len(query) // 100)
        short, long = lists[:len(query) - least + 1], lists[len(query) - least + 1:]
        for i, hits in groupby(heapq.merge(*short)):
            needed = -(-self.percent * (len(query) + self.sizes[i]) // (100 + self.percent))
            overlap = sum(1 for _ in hits)
            if needed > min(len(query), self.sizes[i]) or known(i):
                continue
            for left, posting in zip(range(len(long), 0, -1), long):
                if overlap >= needed or overlap + left < needed:
                    break
                at = bisect_left(posting, i)
                overlap += at < len(posting) and posting[at] == i
            if overlap >= needed:
                yield i


def _root(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _search_block(size: int, percent: int):
    """Links within a block of (set_id, text, component, asks). Rows that ask
    come from elsewhere and are compared with the block's own. Without any, the
    block's own sets are queried until those left belong together."""
    def search(block: pa.Table) -> pa.Table:
        shingles = list(shingle_sets(block["text"].to_pylist(), size))
        named = zip(*(block[c].to_pylist() for c in ("asks", "set_id", "component")), shingles)
        rows = {(asks, i): (of, s) for asks, i, of, s in named if set_id(s) == i}  # an id may have other texts too
        keys = sorted(rows)  # own sets come first
        ids, sets, own = [i for _, i in keys], [rows[k][1] for k in keys], sum(not asks for asks, _ in keys)
        lists, parent, links = Lists(sets, own, percent), list(range(len(keys))), []
        first = {}
        for i, k in enumerate(keys):  # what earlier steps have joined
            parent[_root(parent, i)] = _root(parent, first.setdefault(rows[k][0], i))

        def query(i: int) -> None:
            for j in lists.search(sets[i], lambda j: _root(parent, j) == _root(parent, i)):
                links.append((ids[i], ids[j]))
                parent[_root(parent, j)] = _root(parent, i)

        if own < len(keys):
            for i in range(own, len(keys)):
                query(i)
        else:
            waiting = set(range(own))
            while len(sizes := Counter(_root(parent, i) for i in waiting)) > 1:
                largest = sizes.most_common(1)[0][0]
                for i in [i for i in waiting if _root(parent, i) != largest][:max(1, len(waiting) // 20)]:
                    query(i)
                    waiting.discard(i)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return search


def _joined(sets: DataFrame, links: DataFrame) -> DataFrame:
    """`sets` (hood, part, set_id) with the component that `links` give."""
    named = components(links).select(F.col("node").alias("set_id"), "component")
    return sets.join(named, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def linkable(sets: DataFrame) -> DataFrame:
    """(set_id, doc_id, n_shingles) of the sets that share enough of their first
    shingles with others to link. Copies of a set count as one."""
    each = sets.select("set_id", F.explode("first").alias("shingle"))
    held = W.partitionBy("shingle")
    shared = each.select("set_id", (F.min("set_id").over(held) != F.max("set_id").over(held)).alias("shared")).filter("shared")
    shared = shared.groupBy("set_id").agg(F.count("*").alias("shared"))
    holders = sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"),
                                         F.sum("least").alias("least"))  # each copy counts its shingles again
    return holders.join(shared, "set_id").filter("shared >= least").select("set_id", "doc_id", "n_shingles")


def find_links(docs: DataFrame, sets: DataFrame, size: int, percent: int, block_sets: int, common: np.ndarray) -> DataFrame:
    """(a, b): links between set ids that join all similar sets. Blocks hold
    about `block_sets` sets and no more than about BLOCK_SHINGLES shingles."""
    holders = saved(linkable(sets), "linkable-sets")
    texts = with_keys(docs.select("doc_id", "text"), holders.select("doc_id", "set_id"), "doc_id")
    cut = saved(texts.select("set_id", "text").mapInArrow(_cut(size, percent, common), SEGMENTS), "segments")
    shared = cut.select("set_id", F.explode("segments").alias("segment"))
    first = F.min("set_id").over(W.partitionBy("segment"))
    neighbours = shared.select(F.col("set_id").alias("a"), first.alias("b")).filter("a != b").distinct()
    hoods = components(neighbours).select(F.col("node").alias("set_id"), F.col("component").alias("hood"))
    hoods = saved(hoods.join(holders, "set_id"), "neighbours")
    blocks = F.greatest(F.count("*") / block_sets, F.sum("n_shingles") / BLOCK_SHINGLES)
    sizes = hoods.groupBy("hood").agg(F.ceil(blocks).cast("int").alias("parts"))
    members = saved(hoods.join(sizes, "hood").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")), "neighbourhoods")
    texts = with_keys(docs.select("doc_id", "text"), members.drop("n_shingles"), "doc_id")
    large = members.filter("parts > 1")
    several = not large.isEmpty()
    if several:
        texts = saved(texts, "neighbour-texts")
    search, cell = _search_block(size, percent), ["hood", "part"]
    fields = ["set_id", "text", "component", "asks"]
    own = texts.withColumn("component", F.col("set_id")).withColumn("asks", F.lit(False))
    links = saved(own.select(*cell, *fields).groupBy(*cell).applyInArrow(search, LINKS), "links")
    if not several:
        return links

    def ask(chosen: DataFrame, joined: DataFrame) -> DataFrame:
        """Send the chosen sets to all other blocks of their neighbourhood."""
        known = texts.join(joined.select("set_id", "component"), "set_id")
        asking = known.join(chosen.select("set_id"), "set_id").withColumn("to", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        asking = asking.filter("to != part").select("hood", F.col("to").alias("part"), "set_id", "text", "component", F.lit(True).alias("asks"))
        held = known.join(chosen.select("hood").distinct(), "hood", "left_semi").select(*cell, "set_id", "text", "component", F.lit(False).alias("asks"))
        return saved(held.union(asking).groupBy(*cell).applyInArrow(search_asked, LINKS), "links")

    def search_asked(block: pa.Table) -> pa.Table:
        return search(block) if any(block["asks"].to_pylist()) else pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})

    joined = saved(_joined(large, links), "joined")
    heads = joined.groupBy("hood", "part", "component").agg(F.min("set_id").alias("set_id"))
    links = links.union(ask(heads, joined))
    joined = saved(_joined(large, links), "joined")
    counted = joined.groupBy("hood", "component").count()
    largest = counted.groupBy("hood").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    return links.union(ask(joined.join(largest, "hood").filter("component != largest"), joined))


def link(docs: DataFrame, size: int = 5, percent: int = 80, block_sets: int = 1000) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of `docs` (doc_id,
    text): the size of its set of `size`-word shingles and the smallest id that
    links reach, its own included."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common = common_shingles(docs, size)
    sets = saved(docs.mapInArrow(_describe(size, percent, common), SETS), "shingle-sets")
    full = sets.filter("set_id is not null")
    named = components(find_links(docs, full, size, percent, block_sets, common)).select(F.col("node").alias("set_id"), "component")
    groups = full.groupBy("set_id").agg(F.min("doc_id").alias("least")).join(named, "set_id", "left")
    groups = saved(groups.withColumn("component", F.coalesce("component", "set_id")), "set-components")
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = saved(groups.join(least, "component").select("set_id", "component_id"), "components")
    return sets.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each component, that with the smallest id.
    Rows without an id stay. Rows that share an id are compared by their texts:
    each text that no other row has stays, and one of equal rows. Such rows come
    after all others when the smallest id is chosen."""
    docs, original = set_aside(docs, "_row")
    repeated = saved(docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    keyed, shared = docs.withColumn("_row", F.col("doc_id").cast("long")), not repeated.isEmpty()
    if shared:
        apart = with_keys(keyed, repeated, "doc_id").withColumn(
            "_row", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62)))
        keyed = without_keys(keyed, repeated, "doc_id").unionByName(apart)
    linked = saved(link(keyed.select(F.col("_row").alias("doc_id"), "text"), size, percent), "near-duplicates")
    gone = saved(linked.filter("doc_id != component_id").select(F.col("doc_id").alias("_row")).distinct(), "removed-documents")
    kept = without_keys(keyed, gone, "_row")
    if shared:
        once = with_keys(kept, repeated, "doc_id").dropDuplicates(["_row"])
        kept = without_keys(kept, repeated, "doc_id").unionByName(once)
    return original(kept)
