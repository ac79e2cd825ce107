"""Comparison of all rows within groups, in tiles of bounded size.

A group of n rows is dealt to ceil(n / tile_rows) parts, and each pair of
parts is one tile that a single task compares. A task never holds more than
two parts, however large a group is, and a large group spreads over many
tasks. Tiles return counts and a spanning forest of the links they find, so
no step lists all pairs of a group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def tile_keys(part: Column, parts: Column) -> Column:
    """Array of the tiles (struct of ``low`` and ``high`` part) that hold a
    row of part ``part`` in a group of ``parts`` parts."""
    return F.transform(F.sequence(F.lit(0), parts - 1),
                       lambda other: F.struct(F.least(part, other).alias("low"), F.greatest(part, other).alias("high")))


def dealt_to_tiles(rows: DataFrame, group: str, key: Column, tile_rows: int) -> DataFrame:
    """Repeat each row for every tile of its group, with columns ``part``,
    ``low`` and ``high``. ``key`` decides a row's part; only counts per group
    are joined back."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("parts"))
    return (rows.join(sizes, group).withColumn("part", F.pmod(F.xxhash64(key), F.col("parts")).cast("int"))
            .withColumn("tile", F.explode(tile_keys(F.col("part"), F.col("parts"))))
            .select(*rows.columns, "part", "tile.low", "tile.high"))


def new_links(linked: np.ndarray, part: np.ndarray, low: int, high: int) -> np.ndarray:
    """Keep the links that tile (``low``, ``high``) has to count: those within
    a part only in its own tile, those between two parts in theirs. ``linked``
    is a square boolean matrix, ``part`` has the part of each row."""
    linked = linked & (part[:, None] != part[None, :]) if low != high else linked.copy()
    np.fill_diagonal(linked, False)
    return linked


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """Index of the smallest row that each row reaches over links."""
    label = np.arange(len(linked))
    while True:
        low = np.where(linked, label[None, :], len(linked)).min(axis=1, initial=len(linked))
        low = np.minimum(label, low)
        low = np.minimum(low, low[low])
        if (low == label).all():
            return label
        label = low
