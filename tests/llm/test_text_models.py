import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from occurisk.llm import byte_bpe, interpolated_lm, language_id, packing

ODD_TEXTS = [None, "", " ", "a", "I'll  go\n\n\tnow 123 ½ ¡olé!  x", "<|endoftext|>", "é" * 3000, "漢字 और 🙂", "a" * 5000, "a"]


def test_ids_equal_the_library(documents):
    ranks = byte_bpe.load_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(list(enumerate(ODD_TEXTS))).withColumn("ids", F.lit("another column"))
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks, block_chars=2000), ranks).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert byte_bpe.encode(documents([]), ranks).count() == 0


def test_a_block_is_returned_in_small_batches():
    words = {"_slots": [0, 1], "_sizes": [1, 2], "_data": [7, 8, 9]}
    columns = {c: [None] * 5 + [packing.pack(np.array(v, np.uint32))] for c, v in words.items()}
    texts = [packing.pack(np.array(x, np.uint32)) for x in ([0, 1], [], [1, 1, 0], [0], [1])]
    block = pa.table({"_keep0": [1, 2, None, 4, 5, None], "_texts": [*texts, None], **columns})
    batches = list(byte_bpe.texts_of_block(block, ["doc_id"], most=4))
    assert [b.to_pydict() for b in batches] == [
        {"doc_id": [1, 2, None], "ids": [[7, 8, 9], [], [8, 9, 8, 9, 7]]}, {"doc_id": [4, 5], "ids": [[7], [8, 9]]}]
    flat, ends = np.frombuffer(b"abcdefghij", np.uint8), np.arange(1, 11)
    decoded = [p.to_pydict()["decoded"] for b in batches for p in byte_bpe.with_bytes(b, flat, ends, most=3)]
    assert decoded == [[b"hij"], [b"", b"ijijh"], [b"h", b"ij"]]


def test_repeated_and_missing_ids_keep_their_rows(documents):
    ranks = byte_bpe.load_ranks()
    rows = byte_bpe.encode(documents([(1, "one"), (1, "two words"), (None, "one")]), ranks).collect()
    assert sorted((str(r.doc_id), len(r.ids)) for r in rows) == [("1", 1), ("1", 2), ("None", 1)]


def test_pack_round_trip():
    for values in ([], [0], [1, 2**32 - 1, 7]):
        assert packing.unpack(packing.pack(np.array(values, np.uint32))).tolist() == values


def test_base_score_and_counts(documents):
    texts = {0: "a b a", 1: "A c", 2: None, 3: "zebra", 4: "a b " * 20000}
    found = {r.doc_id: r for r in interpolated_lm.score(documents(list(texts.items())), F.col("doc_id") == 3).collect()}
    tokens = {i: (t or "").lower().split() + [None] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if i != 3 for w in t)
    total, words = sum(counts.values()), len(counts)
    for i, t in tokens.items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + words + 1)) for w in t))
        assert found[i].held_out == (i == 3) and -math.inf < found[i].score < 0
    assert interpolated_lm.score(documents([]), F.lit(False)).count() == 0


def test_mixture_beats_single_words_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = interpolated_lm.score(docs, F.col("doc_id") % 7 == 2).filter("held_out")
    row = held_out.agg(F.sum("score").alias("mixed"), F.sum("base_score").alias("base")).first()
    assert row.mixed > 0.95 * row.base


def test_mixture_is_a_distribution():
    """The chances of all words after one add up to 1, the unknown one included."""
    import numpy as np
    weights = interpolated_lm.learn_mixture(np.array([[3, 4, 20, 100], [0, -1, 8, 5], [3, -1, -1, 9]]), 1000, 50)
    assert np.allclose(weights.sum(axis=1), 1) and weights[0, 0] == 0


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    apart = language_id.held_out(F.col("doc_id"))
    found = language_id.identify(docs.filter(apart), language_id.learn(docs.filter(~apart)))
    row = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right")).first()
    assert row.right > 0.97


def test_texts_without_letters_are_unknown(documents):
    docs = documents([(1, "the cat and the dog", "en", "a"), (2, "der Hund und die Katze", "de", "a"), (3, "no label", None, "a")])
    profiles = language_id.learn(docs)
    assert sorted(profiles) == ["de", "en"]
    odd = documents([(1, None), (2, ""), (3, "12 !?"), (4, "the dog"), (4, "the dog"), (None, "Katze und Hund")]).withColumn("score", F.lit("x"))
    found = sorted((str(r.doc_id), r.lang_pred, r.score > 0) for r in language_id.identify(odd, profiles).collect())
    assert found == [("1", "und", False), ("2", "und", False), ("3", "und", False), ("4", "en", True), ("4", "en", True), ("None", "de", True)]
    assert {r.lang_pred for r in language_id.identify(odd, {}).collect()} == {"und"}
    assert language_id.identify(documents([]), profiles).count() == 0


def test_gather_looks_only_at_picked_runs():
    ends = np.broadcast_to(np.int64(5), 1 << 40)  # far too many runs to copy; all but the first are empty
    values, sizes = packing.gather(np.arange(5), ends, np.array([0, 7, 0], np.uint32))
    assert values.tolist() == [*range(5)] * 2 and sizes.tolist() == [5, 0, 5]


def test_ascii_texts_are_split_alike():
    whole, plain = regex.compile(byte_bpe.PATTERN), re.compile(byte_bpe.ASCII_PATTERN)
    texts = ["".join(x) for n in (1, 2) for x in itertools.product(map(chr, range(128)), repeat=n)]
    texts += ["".join(x) for x in itertools.product("'srevldtmS 1!\n", repeat=4)]
    assert all(plain.findall(x) == whole.findall(x) for x in texts)
