"""The stages of the corpus pipeline on small invented documents with odd rows."""

import importlib.util
import random
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from occurisk.llm import interpolated_lm, language_id, near_duplicates, packing

OWN = ["score", "lang_pred", "size", "source_size", "target", "copies", "kept", "n_words", "_row", "component_id"]
SYLLABLES = {"en": ["th", "er", "on", "an", "re", "he", "in", "ed"], "fr": ["eau", "que", "ai", "ou", "le", "tre", "oi", "ment"]}


def invented(lang, words, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(documents):
    rows = [(i, invented(lang, 60 + i % 80, i), lang, "ab"[i % 2]) for i in range(240) for lang in [("en", "fr")[i % 3 == 0]]]
    rows += [(1000, rows[0][1], "en", "a"), (1001, None, "en", None), (1002, "", None, "b"), (1003, "12 34", "en", "b"), (None, invented("en", 70, "x"), "en", "a"),
             (7, invented("en", 70, "other"), "en", "a"), rows[7]]
    made = documents(rows)
    return made.withColumns({c: F.lit(f"own {c}") for c in OWN})


def test_unlearned_language_goes_and_short_texts_stay(documents):
    rows = [(i, invented("en", 200, i), "en", "a") for i in range(200)] + [(i, invented("en", 3, i), "en", "a") for i in range(300, 340)]
    foreign = " ".join(random.Random(i).choice(["zzkw", "wqxz", "kkzq", "xqww", "qzxk"]) for i in range(200))
    kept = language_id.keep_known(documents(rows + [(900, foreign, None, "a")]))
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, *_ in rows]


def test_rows_that_share_an_id_keep_their_own_texts(documents):
    a, b = invented("en", 50, 1), invented("en", 50, 2)
    kept = near_duplicates.keep_one(documents([(1, a), (2, a), (2, b), (2, b), (3, None), (3, "")]))
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, a), (2, b), (3, ""), (3, "")]


def test_scores_do_not_depend_on_row_order(documents):
    docs = documents([(i, invented("en", 20 + i % 50, i % 90)) for i in range(120)])
    held_out = F.col("doc_id") % 7 == 2
    one, other = ({r.doc_id: r.score for r in interpolated_lm.score(rows, held_out).collect()}
                  for rows in (docs.coalesce(1), docs.orderBy(F.desc("doc_id")).repartition(3)))
    assert one == pytest.approx(other, rel=1e-9)


def test_language_vectors_take_little_memory():
    spec = importlib.util.find_spec(language_id.__name__)
    unused = importlib.util.module_from_spec(spec)  # its tables are not built yet
    spec.loader.exec_module(unused)
    tracemalloc.start()
    unused.text_vector("some words")
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 10_000_000


def test_ended_task_leaves_no_freed_memory():
    last = []

    def task(batches):
        arrays = [np.ones(12_000) for _ in range(1500)]  # 144 MB
        last.append(arrays[-1])  # what is freed below it stays with the process
        yield from batches

    def memory():
        return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1000

    before = memory()
    assert list(packing.tidied(task)(iter([1, 2]))) == [1, 2]
    assert memory() - before < 70
