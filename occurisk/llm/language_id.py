"""Language identification with hyperdimensional profiles.

Letters get random vectors of +1 and -1. A letter's place in a trigram is bound
by rotating its vector, and the three are multiplied into the trigram's vector.
A text is the sum of its trigrams' vectors, a language the sum of its texts'
directions, and a text belongs to the language with the highest cosine.

Learning uses a bounded sample of labelled texts; every text is then compared
in its own row, without a shuffle. Letters of any script are dealt to a fixed
number of vectors by code point, so the tables of vectors have a fixed size.

Odd rows: a text that is NULL or has no letter is `und` with score 0, and so is
every text when nothing could be learned. Of equal cosines the language first in
code-point order wins. `identify` replaces columns named as the added ones;
`keep_known` returns all columns unchanged. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from occurisk.llm.membership import without_keys
from occurisk.llm.packing import tidied
from occurisk.llm.words import set_aside, without
from occurisk.session import saved

UNKNOWN = "und"
CLASSES = 32  # 0 stands for everything between letters
DIMS = 512


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """Class of every code point."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(letters, np.arange(0x110000) % (CLASSES - 1) + 1, 0).astype(np.int32)


@lru_cache(maxsize=1)
def _letter_vectors(seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the pairs that begin a trigram, and of the letters that end it.
    A table of all trigrams would be 32 times as large, in every worker."""
    letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (CLASSES, DIMS)).astype(np.int8)
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[:, None] * second).reshape(-1, DIMS), letters


def text_vector(text: str | None) -> np.ndarray | None:
    """The text's direction, of length 1, or None if it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.concatenate(([0], _letter_classes()[codes], [0]))
    classes = classes[np.concatenate(([True], (classes[1:] > 0) | (classes[:-1] > 0)))]
    if len(classes) < 3:
        return None
    trigrams = (classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:]
    counts = np.bincount(trigrams)
    seen = np.flatnonzero(counts)
    pairs, letters = _letter_vectors()
    vectors = pairs[seen // CLASSES] * letters[seen % CLASSES]
    vector = counts[seen].astype(np.float32) @ vectors.astype(np.float32)
    length = np.linalg.norm(vector)
    return vector / length if length else None


@tidied
def _partial_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            vector = text_vector(text.as_py())
            if vector is not None:
                sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
    yield pa.RecordBatch.from_pydict({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]},
                                     pa.schema({"lang": pa.string(), "vector": pa.list_(pa.float64())}))


def learn(labelled: DataFrame, texts_per_lang: int = 5000) -> dict[str, list[float]]:
    """Profiles from rows of (doc_id, text, lang). About `texts_per_lang`
    texts of each language are used, chosen by a hash of their ids."""
    known = labelled.filter("text is not null and lang is not null")
    sizes = saved(known.groupBy(F.col("lang").alias("sized_lang")).agg(F.count("*").alias("texts")), "language-sizes")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(2**53))
    sample = known.join(sizes, F.col("lang") == F.col("sized_lang")).filter(draw * F.col("texts") < texts_per_lang)
    parts = sample.select("text", "lang").mapInArrow(_partial_profiles, "lang string, vector array<double>")
    sums = (
        parts.select("lang", F.posexplode("vector").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]).alias("vector"))
    )
    return {r["lang"]: r["vector"] for r in sums.collect()}  # one vector for each language


def identify(docs: DataFrame, profiles: dict[str, list[float]], keep: Sequence[str] | None = None) -> DataFrame:
    """`docs` with lang_pred and score, the cosine cut to 0 to 1. `keep` names
    the columns of `docs` to return; by default all."""
    docs = without(docs, "lang_pred", "score")
    langs = sorted(profiles)
    known = np.array([profiles[x] for x in langs], np.float64).reshape(len(langs), DIMS if langs else 0)
    known = (known / np.maximum(np.linalg.norm(known, axis=1, keepdims=True), 1e-12)).astype(np.float32)
    kept = docs.columns if keep is None else list(keep)

    @tidied
    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [], []
            for text in batch.column("text"):
                vector = text_vector(text.as_py()) if langs else None
                cosines = known @ vector if vector is not None else None
                best = None if cosines is None else int(cosines.argmax())
                found.append(UNKNOWN if best is None else langs[best])
                scores.append(0.0 if best is None else min(1.0, max(0.0, float(cosines[best]))))
            columns = [batch.column(c) for c in kept] + [pa.array(found, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "lang_pred", "score"])

    fields = [docs.schema[c] for c in kept]
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.mapInArrow(tag, T.StructType([*fields, *added]))


def keep_known(docs: DataFrame, fence: float = 6.0, least_spread: float = 0.05) -> DataFrame:
    """The rows of `docs` in a language that their labels teach.

    Scores rise with a text's length, so a text is compared with those of the
    same predicted language and about the same length, within a factor of two. It
    goes if its score lies below their first quartile by more than `fence` times
    the spread between their quartiles, or if it has no letter. Rejected rows are
    found again by a hash of id and text."""
    docs, original = set_aside(docs, "_row", "lang_pred", "score", "size")
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    sized = keyed.select("_row", "text", F.floor(F.log2(F.length("text") + 1)).alias("size"))
    found = saved(identify(sized, learn(docs), keep=["_row", "size"]), "language-scores")
    low, high = (F.get("quartiles", F.lit(i)) for i in (0, 1))
    usual = found.groupBy("lang_pred", "size").agg(F.percentile_approx("score", [0.25, 0.75]).alias("quartiles")).select(
        "lang_pred", "size", (low - fence * F.greatest(high - low, F.lit(least_spread))).alias("least"))
    # One row for each learned language and power of two.
    rejected = found.join(F.broadcast(usual), ["lang_pred", "size"]).filter("score < least").select("_row")
    unknown = found.filter(F.col("lang_pred") == UNKNOWN).select("_row")
    gone = saved(rejected.union(unknown).distinct(), "language-rejected")
    return original(without_keys(keyed, gone, "_row"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a quarter of all, by id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
