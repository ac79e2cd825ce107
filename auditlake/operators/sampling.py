"""Exact-size random samples per stratum without gathering a stratum in
one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# The top bits of a row's 63-bit random key choose its bucket.
BUCKET_BITS = 20


def random_key(seed: int, *cols: str) -> Column:
    """A uniform, reproducible non-negative 63-bit key per row."""
    return F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def stratified_sample(df: DataFrame, stratum: str, id_col: str, fraction: float, seed: int,
                      min_per_stratum: int = 1) -> DataFrame:
    """Exactly max(min_per_stratum, ceil(fraction * n)) rows of each stratum
    of n rows, every row equally likely; the same seed gives the same sample.

    Rows are ordered by a random key; a stratum keeps its k smallest keys.
    Key buckets are counted per stratum (a small table of at most
    2^BUCKET_BITS rows per stratum), a running total finds the bucket that
    holds the k-th key, rows in earlier buckets are taken whole, and only
    the rows of that one bucket are ranked exactly. Adds ``stratum_size``.
    """
    keyed = df.withColumn("__key", random_key(seed, id_col)).withColumn(
        "__bucket", F.shiftright(F.col("__key"), 63 - BUCKET_BITS))
    buckets = keyed.groupBy(stratum, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.partitionBy(stratum).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(stratum)
    buckets = (buckets.withColumn("__upto", F.sum("__n").over(running))
               .withColumn("stratum_size", F.sum("__n").over(whole))
               .withColumn("__k", F.greatest(F.lit(min_per_stratum),
                                             F.ceil(F.col("stratum_size") * fraction)).cast("long")))
    cut = (buckets.where((F.col("__upto") >= F.col("__k")) & (F.col("__upto") - F.col("__n") < F.col("__k")))
           .select(stratum, F.col("__bucket").alias("__cut"), "stratum_size",
                   (F.col("__k") - (F.col("__upto") - F.col("__n"))).alias("__need")))
    marked = keyed.join(cut, stratum)
    below = marked.where(F.col("__bucket") < F.col("__cut"))
    edge = marked.where(F.col("__bucket") == F.col("__cut"))
    ranked = edge.withColumn("__r", F.row_number().over(
        Window.partitionBy(stratum).orderBy("__key", id_col))).where(F.col("__r") <= F.col("__need"))
    cols = df.columns + ["stratum_size"]
    return below.select(*cols).unionByName(ranked.select(*cols))
