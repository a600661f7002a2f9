"""Score texts with a bigram model smoothed by deleted interpolation.

A word's probability mixes three estimates: its share after the previous word,
its share of all words, and an equal share for every known word and one for all
unknown ones. The mixture depends on how often the previous word was seen. Its
weights are learned by expectation-maximisation on training texts whose own
counts are taken out first, so that they are as new to the model as held-out ones.

Counts cover all training texts and are never cut or sampled. A block of texts
keeps each of its distinct words and word pairs once, as hashes; these are
shuffled by hash, summed over all blocks and sent back, so a frequent word costs
one entry per block. Each text is then scored from its own list of counts.

Odd rows: a NULL or empty text is its end alone. Rows without an id count as
training texts, repeated rows each count. Without any training text all
estimates are equal shares. An empty table gives an empty result. The input must
come in the same row order when a lost task is run again, as a stored table does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from occurisk.llm.packing import pack, text_blocks, typed_rows, unpack, word_buckets
from occurisk.session import saved

PARTS = "_block long, _bucket int, doc_id long, learned boolean, _text binary, _words binary, _keys binary, _counts binary, _new long"
TYPES = pa.schema({"_block": pa.int64(), "_bucket": pa.int32(), "doc_id": pa.int64(), "learned": pa.bool_(), "_text": pa.binary(),
                   "_words": pa.binary(), "_keys": pa.binary(), "_counts": pa.binary(), "_new": pa.int64()})
COUNTED = "doc_id long, learned boolean, n_tokens long, n_known long, new_words long, words binary, pairs binary, own_words binary, own_pairs binary"
COUNTED_TYPES = pa.schema({"doc_id": pa.int64(), "learned": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(), "new_words": pa.int64(),
                           "words": pa.binary(), "pairs": pa.binary(), "own_words": pa.binary(), "own_pairs": pa.binary()})
SCORES = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"
END = b""  # follows the last word of a text, and stands before its first
ONE = np.uint64(1)
KEY_BITS = ~np.uint64(0xFE)  # 57 bits tell keys apart; seven less take a byte less to send


def _keys(words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Hashes of words, which are odd, then of word pairs, which are even.
    `words` has the hash of each word and `pairs` the numbers of two."""
    both = words[pairs[:, 0]] * np.uint64(0x9E3779B97F4A7C15) + words[pairs[:, 1]]
    both = (both ^ (both >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return np.concatenate([words | ONE, (both ^ (both >> np.uint64(32))) & ~ONE]) & KEY_BITS


def _pairs(texts: list[np.ndarray], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word pairs of a block, and each token's pair. A text's
    numbers end with END, number 0, which also precedes its first word."""
    codes = [np.concatenate(([0], t[:-1])).astype(np.int64) * words + t for t in texts]
    distinct, at = np.unique(np.concatenate(codes), return_inverse=True)
    return np.stack([distinct // words, distinct % words], axis=1), at


def _split(buckets: int, block_chars: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, block in enumerate(text_blocks(batches, block_chars)):
            number = (TaskContext.get().partitionId() << 32) + n
            slots = {END: 0}
            texts = [np.array([slots.setdefault(w, len(slots)) for w in (x.as_py() or "").encode("utf-8", "surrogatepass").lower().split()] + [0],
                              np.uint32) for x in block.column("text")]
            uses = np.bincount(np.concatenate(texts))
            uses[0] = uses.max() + 1  # END stays number 0
            place = np.empty(len(slots), np.uint32)
            place[np.argsort(-uses, kind="stable")] = np.arange(len(slots), dtype=np.uint32)  # small numbers for frequent words pack better
            texts = [place[t] for t in texts]
            hashes = np.empty(len(slots), np.uint64)
            hashes[place] = [xxhash.xxh3_64_intdigest(w) for w in slots]
            learned = np.repeat(block.column("learned").to_numpy(), [len(t) for t in texts])
            pairs, at = _pairs(texts, len(slots))
            keys = _keys(hashes, pairs)
            counts = np.concatenate([np.bincount(np.concatenate(texts), learned, len(slots)), np.bincount(at, learned, len(pairs))])
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order].astype(np.uint32)
            rows = len(texts)
            yield typed_rows(TYPES, rows, _block=pa.array([number] * rows, pa.int64()), _bucket=pa.array(np.arange(rows) % buckets, pa.int32()),
                             doc_id=block.column("doc_id").combine_chunks(), learned=block.column("learned").combine_chunks(),
                             _text=pa.array([pack(t) for t in texts], pa.binary()))
            yield typed_rows(TYPES, 1, _block=pa.array([number]), _bucket=pa.array([number % buckets], pa.int32()), _words=pa.array([pack(hashes)]))
            of = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            for part in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(of)) + 1):
                mine = keys[part]
                steps = np.concatenate((mine[:1], np.diff(mine)))  # small numbers pack better
                yield typed_rows(TYPES, 1, _block=pa.array([number]), _bucket=pa.array([int(of[part[0]])], pa.int32()),
                                 _keys=pa.array([pack(steps)]), _counts=pa.array([pack(counts[part])]))
    return split


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the blocks' counts by their sums. _new has the number of words
    whose first block is the row's."""
    held = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.filter(pc.is_null(table["_keys"])).to_batches()
        held += table.filter(pc.is_valid(table["_keys"])).select(["_block", "_bucket", "_keys", "_counts"]).to_pylist()
    if not held:
        return
    keys = [np.cumsum(unpack(row.pop("_keys"), np.uint64), dtype=np.uint64) for row in held]
    distinct, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    sums = np.bincount(at, np.concatenate([unpack(row.pop("_counts")) for row in held]), len(distinct)).astype(np.uint64)
    new = first[(sums > 0) & (distinct & ONE == ONE)]
    ends = np.cumsum([len(k) for k in keys])
    new = np.bincount(np.searchsorted(ends, new, side="right"), minlength=len(held))
    for i, (row, end) in enumerate(zip(held, ends)):
        yield typed_rows(TYPES, 1, _block=pa.array([row["_block"]]), _bucket=pa.array([row["_bucket"]], pa.int32()),
                         _counts=pa.array([pack(sums[at[end - len(keys[i]):end]])]), _new=pa.array([int(new[i])]))


def _look_up(block: pa.Table) -> pa.Table:
    """The counts of each text's words and pairs, in order. Texts that the
    mixture is learned on also get their own counts."""
    texts = block.filter(pc.is_valid(block["_text"]))
    words = unpack(block.filter(pc.is_valid(block["_words"]))["_words"][0].as_py(), np.uint64)
    sums = block.filter(pc.is_valid(block["_counts"])).sort_by("_bucket")
    numbers = [unpack(t.as_py()) for t in texts["_text"]]
    pairs, at = _pairs(numbers, len(words))
    counts = np.empty(len(words) + len(pairs), np.uint64)
    counts[np.argsort(_keys(words, pairs))] = np.concatenate([unpack(c.as_py(), np.uint64) for c in sums["_counts"]])
    of_word, of_pair = counts[:len(words)], counts[len(words):]
    rows, start, new = [], 0, sum(sums["_new"].to_pylist())
    for doc_id, learned, text in zip(texts["doc_id"].to_pylist(), texts["learned"].to_pylist(), numbers):
        mine = at[start:start + len(text)]
        start += len(text)
        own = [None, None]
        if learned and xxhash.xxh3_64_intdigest(words[text].tobytes()) % 5 == 0:
            own = [pack(n[i].astype(np.uint32)) for _, i, n in (np.unique(x, return_inverse=True, return_counts=True) for x in (text, mine))]
        rows.append((doc_id, learned, len(text), int((of_word[text] > 0).sum()), new, pack(of_word[text]), pack(of_pair[mine]), *own))
        new = 0
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), COUNTED_TYPES)], schema=COUNTED_TYPES)


def _before(words: np.ndarray) -> np.ndarray:
    """Of each token, the count of the word before it."""
    return np.concatenate((words[-1:], words[:-1]))


def _bins(before: np.ndarray) -> np.ndarray:
    return np.where(before > 0, np.log2(np.maximum(before, 1)).astype(int) + 1, 0)


def _held_out_cases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each case comes up: the bin of the previous word's count, and
    quarter logarithms of the pair's share and of the word's count."""
    seen: dict[tuple[int, int, int], int] = {}
    for batch in batches:
        for row in batch.to_pylist():
            words = unpack(row["words"], np.uint64).astype(float) - unpack(row["own_words"])
            pairs = unpack(row["pairs"], np.uint64).astype(float) - unpack(row["own_pairs"])
            before = _before(words)
            share = np.where(pairs > 0, np.rint(-4 * np.log2(np.maximum(pairs, 1) / np.maximum(before, 1))), -1)
            count = np.where(words > 0, np.rint(4 * np.log2(np.maximum(words, 1))), -1)
            cases, times = np.unique(np.stack([_bins(before), share, count]).astype(int), axis=1, return_counts=True)
            for case, n in zip(cases.T.tolist(), times.tolist()):
                seen[tuple(case)] = seen.get(tuple(case), 0) + n
    columns = list(zip(*((*case, n) for case, n in seen.items()))) or [()] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["bin", "share", "count", "times"])


def learn_mixture(cases: np.ndarray, tokens: int, words: int, rounds: int = 50) -> np.ndarray:
    """Weights of the pair, word and equal shares for each bin of the previous
    word's count, from rows of (bin, share, count, times)."""
    weights = np.full((66, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5  # nothing follows a word never seen
    if not len(cases):
        return weights
    of, share, count, times = cases.T
    estimates = np.stack([np.where(share >= 0, 2.0 ** (-share / 4), 0), np.where(count >= 0, 2.0 ** (count / 4) / max(tokens, 1), 0),
                          np.full(len(cases), 1 / (words + 1))], axis=1)
    for _ in range(rounds):
        parts = weights[of] * estimates
        parts *= (times / parts.sum(axis=1))[:, None]
        total = np.stack([np.bincount(of, p, len(weights)) for p in parts.T], axis=1)
        seen = total.sum(axis=1) > 0
        weights[seen] = (total[seen] + 1e-3) / (total[seen] + 1e-3).sum(axis=1, keepdims=True)
        weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def score(docs: DataFrame, held_out: Column, block_chars: int = 16_000_000) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)
    of every row of `docs` (doc_id, text): log10 probabilities by single words
    with add-one counts, and by the mixture. Only rows that are not `held_out`
    are learned from."""
    buckets = word_buckets(docs)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (~F.coalesce(held_out, F.lit(False))).alias("learned"))
    counted = saved(
        rows.mapInArrow(_split(buckets, block_chars), PARTS).repartition(buckets, "_bucket").mapInArrow(_sum_counts, PARTS)
        .groupBy("_block").applyInArrow(_look_up, COUNTED), "text-counts", compression="zstd")
    tokens, words = counted.agg(F.sum(F.when(F.col("learned"), F.col("n_tokens"))), F.sum("new_words")).first()
    tokens, words = tokens or 0, words or 0
    cases = counted.filter("own_words is not null").mapInArrow(_held_out_cases, "bin long, share long, count long, times long")
    cases = cases.groupBy("bin", "share", "count").agg(F.sum("times").alias("times")).collect()  # a few thousand kinds of case
    weights = learn_mixture(np.array(cases, np.int64).reshape(-1, 4), tokens, words)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, mixed = [], []
            for word, pair in zip(batch.column("words"), batch.column("pairs")):
                word, pair = (unpack(x.as_py(), np.uint64).astype(float) for x in (word, pair))
                before = _before(word)
                mix = weights[_bins(before)]
                chance = mix[:, 0] * pair / np.maximum(before, 1) + mix[:, 1] * word / max(tokens, 1) + mix[:, 2] / (words + 1)
                base.append(float(np.log10((word + 1) / (tokens + words + 1)).sum()))
                mixed.append(float(np.log10(chance).sum()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "learned", "n_tokens", "n_known")), pa.array(base), pa.array(mixed)],
                                             names=["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"])

    scored = counted.select("doc_id", "learned", "n_tokens", "n_known", "words", "pairs").mapInArrow(add_up, SCORES)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
