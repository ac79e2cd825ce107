"""Top-1 and top-n per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
                   payload: Sequence[str]) -> DataFrame:
    """For each key, the payload of the row that is greatest by ``order``
    (compared left to right, NULLs lowest).

    This is a max over a struct, an aggregate that combines map-side, so a
    key holding a large share of the rows still spreads over all tasks.
    Put a ``c.isNotNull()`` in front of a column to sort its NULLs last.
    """
    keys = [key] if isinstance(key, str) else list(key)
    best = F.max(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                          *[F.col(p).alias(p) for p in payload]))
    return (df.groupBy(*keys).agg(best.alias("__best"))
            .select(*keys, *[F.col(f"__best.{p}").alias(p) for p in payload]))


def top_n_per_key(df: DataFrame, key: str, order: Sequence[Column], n: int,
                  position: str = "position") -> DataFrame:
    """Rows ranked 1..n within each key by ``order``.

    Spark plans the rank filter as a per-partition group limit before the
    shuffle, so each task forwards at most n rows per key.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return (df.withColumn(position, F.row_number().over(w).cast("long"))
            .where(F.col(position) <= n))
