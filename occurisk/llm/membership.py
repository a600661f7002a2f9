"""Find or drop rows by key without shuffling the rows that have no match.

A bitmap of fixed size, with one bit for each hash value, is sent to all tasks.
Rows whose bit is unset can't match and stay where they are; only the others
are shuffled and compared exactly. The bitmap doesn't grow with the data; with
very many keys it merely saves less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

BITS = 1 << 26  # 8 MB


def _slot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS)) + 1


def _marked(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """`rows` with _maybe: whether the key's bit is set."""
    at = F.bitmap_bit_position(_slot(key))
    maps = keys.groupBy(F.bitmap_bucket_number(_slot(key)).alias("_bucket")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    joined = rows.join(F.broadcast(maps), F.bitmap_bucket_number(_slot(key)) == F.col("_bucket"), "left")
    return joined.withColumn("_maybe", is_set).drop("_bucket", "_bits")


def with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """`rows` joined with the columns of `keys`, which has each key once."""
    return _marked(rows, keys, key).filter("_maybe").drop("_maybe").join(keys, key)


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """`rows` whose key isn't in `keys`. Rows without a key stay."""
    marked = _marked(rows, keys, key)
    checked = marked.filter("_maybe").join(keys.select(key), key, "left_anti")
    return marked.filter("not _maybe").unionByName(checked).drop("_maybe")
