"""Mix sources to target weights.

Each source gets a share of the mix by its weight, but no more than
`max_repeat` times its own size; what it cannot use goes to the others by
weight. A document is then repeated floor(rate) times, with rate the source's
target over its size, plus one more copy with a probability equal to the
fraction. That draw is a hash of the document's id and a seed, so reruns agree.

Only two aggregates leave the scan: one row per source and task, and the small
table of targets that is joined back, so a source holding most rows is no
hotter than any other.

Odd rows: a NULL text has size 0. A NULL source is a source of its own, last in
order. Rows that share an id, or have none, share one draw. `repetitions`
replaces columns named as the added ones; `mix` returns all columns unchanged.
An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window as W, functions as F

from occurisk.llm.words import set_aside, without, word_count
from occurisk.session import saved


def source_targets(sized: DataFrame, share: float = 1.5, weights: Sequence[float] = (3.0, 1.0, 2.0),
                   max_repeat: float = 2.0) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    `weights` are dealt to the sources in code point order, repeating. The
    unpartitioned windows see one row per source."""
    total, weight_sum = W.partitionBy(), W.partitionBy()
    in_order = W.orderBy(F.col("source").asc_nulls_last())
    by_ratio = W.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, 0)
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    full = F.col("filled") + F.col("ratio") * (F.col("weights") - F.col("weights_so_far")) <= F.col("budget")
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(total), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(weight_sum)
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(dealt, (F.row_number().over(in_order) - 1) % len(weights)))
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeat)))
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(total) * F.lit(float(share)))
        .withColumn("weights", F.sum("weight").over(total))
        .withColumn("filled", F.sum("most").over(by_ratio))
        .withColumn("weights_so_far", F.sum("weight").over(by_ratio))
        .withColumn("full", full)
        .withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(left * F.col("weight") / open_weight))
        .select("source", "source_size", "target")
    )


def repetitions(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (3.0, 1.0, 2.0),
                max_repeat: float = 2.0, seed: int = 17) -> DataFrame:
    """`docs` (doc_id, text, source, ...) with size in words, source_size,
    target and copies: how often the mix holds the document."""
    sized = without(docs, "size", "source_size", "target", "copies").withColumn("size", word_count(F.col("text")))
    targets = saved(source_targets(sized.select("source", "size"), share, weights, max_repeat), "mix-targets")
    targets = targets.withColumnRenamed("source", "target_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(2**53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .drop("target_source").withColumn("copies", copies)
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents, each as often as its source's rate says, with the
    columns of `docs`."""
    docs, original = set_aside(docs, "size", "source_size", "target", "copies", "target_source")
    repeated = repetitions(docs, **options)
    times = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return original(repeated.filter("copies > 0").withColumn("copies", times))
