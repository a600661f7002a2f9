import random
from itertools import combinations

import numpy as np
import pytest

from occurisk.llm import graph, near_duplicates


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * len(sets[i] | sets[j]):
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


def made_up_texts(seed):
    """Random words with copies, near copies and a passage that many share."""
    rng = random.Random(seed)
    word = lambda: "w%d" % rng.randrange(3000)
    passage = [word() for _ in range(40)]
    texts = []
    for _ in range(60):
        base = (passage if rng.random() < 0.5 else []) + [word() for _ in range(rng.randrange(1, 150))]
        texts.append(base)
        for _ in range(rng.randrange(4)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(copy)
    return [(i, " ".join(t)) for i, t in enumerate(texts)]


@pytest.mark.parametrize("size,percent,block_sets", [(3, 90, 1000), (5, 80, 3)])
def test_join_equals_brute_force(documents, size, percent, block_sets):
    rows = made_up_texts(size)
    found = near_duplicates.link(documents(rows), size, percent, block_sets).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, size, percent)


def test_odd_rows(documents):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "Two Words"), (5, "two\twords "), (6, "word"), (7, "same " * 50000), (7, "same " * 50000)]
    found = near_duplicates.link(documents(rows), 3, 90).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7), (7, 1, 7)]
    assert near_duplicates.link(documents([])).count() == 0


def test_keep_one_keeps_columns_and_rows_without_id(documents):
    text = "one two three four five six seven eight nine ten"
    docs = documents([(1, text), (2, text), (3, None), (3, None), (None, text)]).selectExpr("*", "1 as n_shingles", "2 as component_id")
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None"]


@pytest.mark.parametrize("percent", [70, 80, 90, 100])
def test_similar_sets_share_a_segment(percent):
    rng = np.random.default_rng(percent)
    cutter = near_duplicates.Segments(percent)
    for size in [1, 2, 5, 9, 10, 20, 50, 200, 1000]:
        for _ in range(30):
            pool = np.unique(rng.integers(0, 2**63, 2 * size + 2, dtype=np.uint64) * np.uint64(2))
            one = pool[rng.permutation(len(pool))[:size]]
            changes = (100 - percent) * size // (100 + percent)
            other = np.concatenate((one[changes:], np.setdiff1d(pool, one)[:changes]))
            assert set(cutter.of(np.sort(one))) & set(cutter.of(np.sort(other)))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in graph.components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


@pytest.mark.parametrize("percent", [70, 80, 90, 100])
def test_linked_sets_share_first_shingles(percent):
    rng = np.random.default_rng(percent)
    for size in [1, 2, 5, 9, 10, 11, 50, 200, 1000]:
        for _ in range(30):
            pool = np.unique(rng.integers(0, 2**63, 2 * size + 2, dtype=np.uint64))
            one = pool[rng.permutation(len(pool))[:size]]
            other = one[:-(-percent * size // 100)]
            common = np.sort(one[::3])
            first = [set(near_duplicates.first_shingles(np.sort(s), percent, common).tolist()) for s in (one, other)]
            assert len(first[0] & first[1]) >= near_duplicates.least_shared(len(other))


def test_texts_that_share_a_passage_are_not_compared(documents):
    """Made-up texts: all have a tenth in common, and two are near copies."""
    texts = [" ".join(["shared%d" % i for i in range(20)] + ["own%d-%d" % (n, i) for i in range(180)]) for n in range(30)]
    docs = documents([*enumerate(texts), (30, texts[7] + " end")])
    sets = docs.select("doc_id", "text").mapInArrow(near_duplicates._describe(5, 80, np.empty(0, np.uint64)), near_duplicates.SETS)
    assert sorted(r.doc_id for r in near_duplicates.linkable(sets).collect()) == [7, 30]
