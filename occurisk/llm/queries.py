"""The operators applied to the corpus tables of a folder: each function takes
(spark, data_dir) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from occurisk.llm import (
    byte_bpe, interpolated_lm, language_id, lexical_search, mixing, near_duplicates, phrase_index, quality, url_filter, vector_search, warc,
    whitening,
)
from occurisk.session import work_dir
from occurisk.sources import tables

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    docs = tables.load(spark, data_dir, "documents")
    return mixing.repetitions(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the quality verdict of each document."""
    return quality.judge(tables.load(spark, data_dir, "documents")).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL filter for each page."""
    return url_filter.judge_urls(tables.load(spark, data_dir, "pages"), URL_RULES)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of them."""
    docs = tables.load(spark, data_dir, "documents")
    apart = language_id.held_out(F.col("doc_id"))
    profiles = language_id.learn(docs.filter(~apart))
    return language_id.identify(docs.select("doc_id", "text"), profiles, keep=["doc_id"]).select(
        "doc_id", apart.alias("held_out"), "lang_pred", "score")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes
    they decode to."""
    ranks = byte_bpe.load_ranks()
    encoded = byte_bpe.encode(tables.load(spark, data_dir, "documents"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors, by inner product, of every fiftieth."""
    rows = tables.load(spark, data_dir, "embeddings").filter(vector_search.usable(F.col("embedding")))
    vectors = rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector_search.scaled(F.col("embedding")).alias("vector"))
    return vector_search.search(vectors, vectors.filter("vec_id % 50 = 0"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back."""
    folder = work_dir(spark, "archives")
    warc.write(tables.load(spark, data_dir, "pages"), folder)
    return warc.read(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and group of each document; three-word shingles that
    agree to nine tenths link two documents."""
    return near_duplicates.link(tables.load(spark, data_dir, "documents"), size=3, percent=90)


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document, learned from six sevenths of them."""
    docs = tables.load(spark, data_dir, "documents")
    return interpolated_lm.score(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector on the four directions of greatest variance, scaled to unit
    variance, with its exact deviation from the mean and the quality of the fit.
    A deviation beyond 64 bits is NULL."""
    rows = tables.load(spark, data_dir, "embeddings").filter(vector_search.usable(F.col("embedding")))
    vectors = whitening.usual_length(rows.select("vec_id", vector_search.scaled(F.col("embedding")).alias("vector")))
    fitted, distinct = whitening.fit(vectors, components=4)
    error = whitening.identity_error(whitening.whiten(distinct, fitted), len(fitted.variances))
    count, sums = F.lit(fitted.count).cast("long"), F.array(*[F.lit(int(x)) for x in fitted.sums]).cast("array<long>")
    away = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(count, x), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.get(F.array(*[F.lit(float(x)) for x in fitted.explained]).cast("array<double>"), F.col("pos"))
    return whitening.whiten(vectors, fitted).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), count.alias("n"), "deviation", F.col("col").alias("whitened"),
        explained.alias("explained"), F.lit(error).alias("identity_error"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in runs of ten words of a benchmark
    item, and which items those are."""
    index = phrase_index.build(tables.load(spark, data_dir, "documents"))
    found = phrase_index.find(index, tables.load(spark, data_dir, "benchmark"), size=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    listed = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(listed.cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    index = lexical_search.build(tables.load(spark, data_dir, "documents"))
    return lexical_search.search(index, tables.load(spark, data_dir, "benchmark"), k=10)
