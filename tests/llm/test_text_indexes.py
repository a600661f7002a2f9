"""Phrase and term indexes against brute force over small invented texts."""

import math
import random
import re

import pytest

from occurisk.llm import lexical_search, phrase_index

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def invented_texts(count, seed, words=("la", "Écho", "un", "b2", "到", "Zoo", "x", "été")):
    """Made-up texts of few distinct words, so that phrases recur."""
    rng = random.Random(seed)
    return ["".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(rng.randint(0, 60))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    odd = [None, "", " ,;", "LA la", "İstanbul Straße", "la " * 3000, "zoo\x00x"]
    found = invented_texts(150, 1) + odd
    return found + found[:40]  # repeated texts


@pytest.fixture(scope="module")
def items():
    return [(i, text) for i, text in enumerate(invented_texts(12, 2) + ["zoo x", "la la la la", None, "", "absent", "istanbul", "LA la"])]


def expected_hits(text, items, size):
    held, hit, found = terms(text), set(), set()
    for item, item_text in items:
        words = terms(item_text)
        for start in range(max(1, len(words) - size + 1) if words else 0):
            phrase = words[start:start + size]
            for at in range(len(held) - len(phrase) + 1):
                if held[at:at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(item)
    return len(held), hit, sorted(found)


@pytest.mark.parametrize("block_chars, block_bytes", [(16_000_000, 8_000_000), (3000, 1500)])
def test_phrases_equal_brute_force(spark, texts, items, block_chars, block_bytes):
    docs = spark.createDataFrame([(i % 150, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    index = phrase_index.build(docs, ["doc_id", "text"], block_chars)
    rows = phrase_index.find(index, spark.createDataFrame(items, "item_id long, text string"), 4, block_bytes).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in rows) == sorted((i % 150, t or "") for i, t in enumerate(texts))
    for row in rows:
        count, hit, found = expected_hits(row["text"], items, 4)
        assert (row["n_words"], sorted(row["items"])) == (count, found)
        assert [i for a, b in row["spans"] for i in range(a, b)] == sorted(hit)
        assert all(a[1] < b[0] for a, b in zip(row["spans"], row["spans"][1:]))


def test_cut_removes_passages(spark):
    docs = spark.createDataFrame([(1, "Keep this. One two, three! And this."), (2, "one two three"), (3, "clean"), (4, None)], "doc_id long, text string")
    found = phrase_index.find(phrase_index.build(docs, ["doc_id", "text"]), spark.createDataFrame([(7, "one TWO three")], "item_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in phrase_index.cut(found).collect()} == {1: "Keep this. ! And this.", 2: "", 3: "clean", 4: None}


def test_indexes_of_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    one, item = spark.createDataFrame([(1, "a b")], docs.schema), spark.createDataFrame([(None, "a b"), (5, "a")], items.schema)
    assert phrase_index.find(phrase_index.build(docs), item).collect() == []
    assert [tuple(r) for r in phrase_index.find(phrase_index.build(one), items).collect()] == [(1, 2, [], [])]
    assert [tuple(r) for r in phrase_index.find(phrase_index.build(one), item).collect()] == [(1, 2, [(0, 2)], [5])]
    assert lexical_search.search(lexical_search.build(docs), item).collect() == []
    assert lexical_search.search(lexical_search.build(one), items).collect() == []


def expected_ranks(docs, items, k):
    held = [(i, terms(t)) for i, t in docs]
    held = [(i, t) for i, t in held if t and i is not None]
    total = sum(len(t) for _, t in held)
    result = []
    for item, text in items:
        scores = []
        for doc, words in held:
            size, score = 100 - 90 + 90 * len(words) * len(held) // total, 0
            for term in set(terms(text)):
                holders, times = sum(term in t for _, t in held), words.count(term)
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders + 1)))
                score += weight * (1000000000 * times // (1000 * times + 8 * size))
            scores.append((-score, doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return result


@pytest.mark.parametrize("block_chars, block_terms", [(16_000_000, 100_000), (4000, 25)])
def test_ranks_equal_brute_force(spark, texts, items, block_chars, block_terms):
    docs = [(1000 - i, t) for i, t in enumerate(texts)] + [(i + 2000, "un zoo " * (i % 3)) for i in range(600)] + [(None, "zoo")]
    index = lexical_search.build(spark.createDataFrame(docs, "doc_id long, text string"), block_chars)
    found = lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"), 4, block_terms)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected_ranks(docs, items, 4))
