"""Positions 1..N in a total order, without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from auditlake.sources.lake import checkpoint_root


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of ``df`` 1..N in the order given by ``order``.

    The rows are range-partitioned and sorted by Spark, then written to the
    session's checkpoint folder so that both passes below see the same
    partitions. One pass counts rows per partition (one small row per
    partition); a running total over those counts gives each partition's
    offset, which is added to the row's place within its partition.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("__pid", F.spark_partition_id())
               .withColumn("__mid", F.monotonically_increasing_id())
               .checkpoint())
    parts = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    return (ordered.join(F.broadcast(parts.select("__pid", "__first", "__offset")), "__pid")
            .withColumn(name, (F.col("__offset") + F.col("__mid") - F.col("__first") + 1).cast("long"))
            .drop("__pid", "__mid", "__first", "__offset"))
