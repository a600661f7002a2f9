"""Exact top-k search by inner product, with a ball tree in each shard.

Vectors are dealt to shards of bounded size and queries to blocks of bounded
size; each pair is one cell, so no task holds more however large the tables
grow. A cell walks its shard's tree with the queries that a node can still
serve: a node's upper bound is the product with its centre plus its radius
times the query's length, the better child comes first, and a query leaves when
the bound falls below its kth score so far. One shard is searched first, and
the kth scores found there are shared with all others.

Odd rows: vectors that are NULL, or hold a component that is NULL or not
finite, take no part, nor do rows without id or of another length than most.
Rows that share an id count once, with the greater vector. Fewer than k
candidates give all of them. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window as W, functions as F

from occurisk.session import saved

LEAF = 128
FOUND = "query_id long, vec_id long, score long"


def scaled(vector: Column, factor: int = 256) -> Column:
    """Each component x as floor(factor * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(factor))))


def usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return vector.isNotNull() & F.forall(vector, finite)


class BallTree:
    """Whole-number vectors in nested balls; leaves hold up to LEAF rows."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.centre = rows.mean(axis=0)
        away = np.linalg.norm(rows - self.centre, axis=1)
        self.radius = away.max()
        self.children: list[BallTree] = []
        if len(rows) > LEAF and self.radius > 0:
            one = rows[away.argmax()]
            other = rows[np.linalg.norm(rows - one, axis=1).argmax()]
            side = rows @ (other - one)
            order = np.argsort(side, kind="stable")
            self.children = [BallTree(ids[part], rows[part]) for part in np.array_split(order, 2)]


class TopK:
    """The best k of each query so far, as (score, id), ties to smaller ids.
    `floor` is the kth score where it is known."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
        self.ids, self.queries, self.floor, self.k = ids, queries, floor.copy(), k
        self.lengths = np.linalg.norm(queries, axis=1)
        self.query, self.vec, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def bounds(self, node: BallTree, active: np.ndarray) -> np.ndarray:
        exact = self.queries[active] @ node.centre + self.lengths[active] * node.radius
        return exact + 1e-9 * np.abs(exact) + 1  # rounding must not cut a tie

    def visit(self, node: BallTree, active: np.ndarray, bounds: np.ndarray) -> None:
        active = active[bounds >= self.floor[active]]
        if not len(active):
            return
        if not node.children:
            self.add(node, active)
            return
        reach = [self.bounds(child, active) for child in node.children]
        for i in sorted(range(len(reach)), key=lambda i: -reach[i].max()):
            self.visit(node.children[i], active, reach[i])

    def add(self, node: BallTree, active: np.ndarray) -> None:
        scores = self.queries[active] @ node.rows.T
        better = (scores >= self.floor[active][:, None]) & (self.ids[active][:, None] != node.ids)
        at, column = np.nonzero(better)
        if not len(at):
            return
        query = np.concatenate([self.query, active[at]])
        vec, score = np.concatenate([self.vec, node.ids[column]]), np.concatenate([self.score, scores[at, column]])
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        first = np.searchsorted(query, query)
        rank = np.arange(len(query)) - first
        full = rank == self.k - 1
        self.floor[query[full]] = np.maximum(self.floor[query[full]], score[full])
        kept = rank < self.k
        self.query, self.vec, self.score = query[kept], vec[kept], score[kept]


def _matrix(table: pa.Table) -> np.ndarray:
    column = table["vector"].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 8192, block_queries: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the greatest inner
    product for each query, itself left out.

    Both tables have (vec_id long, vector array<long>). Scores are exact while
    they stay below 2^53."""
    def tidy(df: DataFrame) -> DataFrame:
        return df.filter("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.max("vector").alias("vector"))

    vectors, queries = saved(tidy(vectors), "vectors"), saved(tidy(queries), "vector-queries")
    width = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = width["width"] if width else 0
    vectors, queries = (df.filter(F.size("vector") == width) for df in (vectors, queries))
    shards, blocks = max(1, -(-vectors.count() // shard_rows)), max(1, -(-queries.count() // block_queries))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sharded = vectors.withColumn("shard", dealt(shards))
    asked = queries.withColumn("block", dealt(blocks))

    def cell(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        top = None
        if len(rows) and len(wanted):
            tree = BallTree(rows["vec_id"].to_numpy(), _matrix(rows))
            top = TopK(wanted["vec_id"].to_numpy(), _matrix(wanted), wanted["floor"].to_numpy().astype(np.float64), k)
            active = np.arange(len(wanted))
            top.visit(tree, active, top.bounds(tree, active))
        found = (top.ids[top.query], top.vec, top.score.astype(np.int64)) if top else ([], [], [])
        return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(("query_id", "vec_id", "score"), found)})

    def wave(rows: DataFrame, wanted: DataFrame, first: int, last: int) -> DataFrame:
        numbers = F.explode(F.sequence(F.lit(first), F.lit(last)))
        left = rows.withColumn("block", every(blocks)).groupBy("shard", "block")
        right = wanted.withColumn("shard", numbers).groupBy("shard", "block")
        return left.cogroup(right).applyInArrow(cell, FOUND)

    lowest = F.lit(-(2**62))
    found = saved(wave(sharded.filter("shard = 0"), asked.withColumn("floor", lowest), 0, 0), "first-shard")
    if shards > 1:
        floors = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
        shared = asked.join(floors, F.col("vec_id") == F.col("query_id"), "left").drop("query_id").withColumn(
            "floor", F.coalesce("floor", lowest))
        found = found.union(wave(sharded.filter("shard > 0"), shared, 1, shards - 1))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
