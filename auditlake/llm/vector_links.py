"""Near-duplicate embeddings by tiled comparison in PCA order.

Vectors of one label are compared in tiles. Within a tile the vectors are
turned to the principal axes of the whole table, so the leading dimensions
hold most of their length. Products are summed over the leading dimensions
first; where the product of the remaining lengths can no longer lift the
cosine to the threshold, the pair is dropped. What is left is checked on the
original components in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from auditlake.llm.tiles import new_links, smallest_reachable
from auditlake.operators.components import connected_components
from auditlake.sources.lake import checkpoint_root

MIN_COSINE = 0.98
TILE_ROWS = 1024

# Dimensions added to the products before each test of the bound.
STEP = 16

# Rounding room of the bound and of the turned vectors.
ROOM = 1e-9


def usable(vector: str | Column) -> Column:
    """Whether a vector is not NULL and holds only finite components, not all zero."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, scaled first so that squares neither overflow nor vanish."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def by_length(vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length."""
    lengths = vectors.map(len).to_numpy()
    for dims in np.unique(lengths):
        at = np.flatnonzero(lengths == dims)
        yield at, np.array(vectors.iloc[at].to_list(), float)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length, the orthonormal axes of the unit vectors by falling
    share of their squared length. Each task sums its outer products; an
    aggregate adds up their cells, so the driver gets dims x dims numbers."""
    def outer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in by_length(batch["embedding"]):
                x = unit(x)
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + x.T @ x
        if totals:
            yield pd.DataFrame({"dims": list(totals), "cells": [t.ravel() for t in totals.values()]})

    cells = (vectors.select("embedding").mapInPandas(outer, "dims int, cells array<double>")
             .select("dims", F.posexplode("cells").alias("cell", "part"))
             .groupBy("dims", "cell").agg(F.sum("part").alias("total")).collect())
    totals = {dims: np.zeros(dims * dims) for dims in {r.dims for r in cells}}
    for r in cells:
        totals[r.dims][r.cell] = r.total
    return {dims: np.linalg.eigh(t.reshape(dims, dims))[1][:, ::-1] for dims, t in totals.items()}


def linked_pairs(vectors: np.ndarray, axes: np.ndarray, min_cosine: float = MIN_COSINE) -> np.ndarray:
    """Square matrix: which of the vectors have a cosine of ``min_cosine`` or more."""
    units = unit(vectors)
    turned = units @ axes
    suffix = np.sqrt(np.maximum((turned[:, ::-1] ** 2).cumsum(axis=1)[:, ::-1], 0))
    lead = turned[:, :STEP] @ turned[:, :STEP].T
    rest = suffix[:, STEP] if turned.shape[1] > STEP else np.zeros(len(turned))
    i, j = np.nonzero(np.triu(lead + np.outer(rest, rest) >= min_cosine - ROOM, 1))
    product = lead[i, j]
    for at in range(STEP, turned.shape[1], STEP):
        product = product + np.einsum("nd,nd->n", turned[i, at:at + STEP], turned[j, at:at + STEP])
        rest = suffix[:, at + STEP] if at + STEP < turned.shape[1] else np.zeros(len(turned))
        able = product + rest[i] * rest[j] >= min_cosine - ROOM
        i, j, product = i[able], j[able], product[able]
    exact = np.einsum("nd,nd->n", units[i], units[j]) >= min_cosine
    linked = np.zeros((len(vectors), len(vectors)), bool)
    linked[i[exact], j[exact]] = linked[j[exact], i[exact]] = True
    return linked


def tiled(vectors: DataFrame, axes: Broadcast, min_cosine: float, tile_rows: int) -> DataFrame:
    """Deal the vectors of each label to strips along the first principal
    axis, and repeat each row for every tile that compares it.

    Linked unit vectors lie at most ``reach`` apart, so strips of that width
    need comparing only with themselves and their neighbours. A strip with
    many rows is split into parts; only counts per strip are joined back.
    """
    reach = math.sqrt(max(2 - 2 * min_cosine, 1e-6)) + 1e-6

    def strips(embeddings: pd.Series) -> pd.Series:
        out = np.zeros(len(embeddings), np.int64)
        for at, x in by_length(embeddings):
            out[at] = np.floor(unit(x) @ axes.value[x.shape[1]][:, 0] / reach)
        return pd.Series(out)

    placed = vectors.withColumn("strip", F.pandas_udf(strips, "long")("embedding"))
    sizes = placed.groupBy("label", "strip").agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("parts"))
    sides = (sizes.join(sizes.select("label", (F.col("strip") - 1).alias("strip"), F.col("parts").alias("above")),
                        ["label", "strip"], "left")
             .join(sizes.select("label", (F.col("strip") + 1).alias("strip"), F.col("parts").alias("below")),
                   ["label", "strip"], "left"))

    def tiles(count: str, low: Callable[[Column], Column], high: Callable[[Column], Column]) -> Column:
        return F.when(F.col(count) > 0, F.transform(F.sequence(F.lit(0), F.col(count) - 1), lambda o: F.struct(
            low(o).alias("low"), high(o).alias("high")))).otherwise(F.array())

    def at(strip: Column, part: Column) -> Column:
        return F.struct(strip.alias("strip"), part.cast("int").alias("part"))

    own = at(F.col("strip"), F.col("part"))
    return (placed.join(sides, ["label", "strip"])
            .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
            .withColumn("tile", F.explode(F.concat(
                tiles("parts", lambda o: F.least(own, at(F.col("strip"), o)), lambda o: F.greatest(own, at(F.col("strip"), o))),
                tiles("above", lambda o: own, lambda o: at(F.col("strip") + 1, o)),
                tiles("below", lambda o: at(F.col("strip") - 1, o), lambda o: own))))
            .select("vec_id", "embedding", "label", "tile.low", "tile.high", (own == F.col("tile.low")).cast("int").alias("side")))


def compared(vectors: DataFrame, min_cosine: float, tile_rows: int) -> DataFrame:
    """Per vector and tile, the number of vectors linked to it there and the
    smallest vec_id it reaches (itself included)."""
    axes = vectors.sparkSession.sparkContext.broadcast(principal_axes(vectors))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", ignore_index=True)
        linked = np.zeros((len(rows), len(rows)), bool)
        for at, x in by_length(rows["embedding"]):
            linked[np.ix_(at, at)] = linked_pairs(x, axes.value[x.shape[1]], min_cosine)
        linked = new_links(linked, rows["side"].to_numpy(), 0, int(rows["low"][0] != rows["high"][0]))
        return pd.DataFrame({"vec_id": rows["vec_id"], "links": linked.sum(axis=1),
                             "joined": rows["vec_id"].to_numpy()[smallest_reachable(linked)]})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return tiled(vectors, axes, min_cosine, tile_rows).groupBy("label", "low", "high").applyInPandas(
        compare, f"vec_id {kind}, links long, joined {kind}")


def vector_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links between the vectors of ``vectors`` (``vec_id``, ``embedding``,
    ``label``) with equal labels and a cosine of ``min_cosine`` or more.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest vec_id reachable over links) and
    ``kept`` (whether that is its own). Vectors that are NULL, zero or hold
    NULL or non-finite components, and those without a label or id, link with
    nothing; neither do vectors of different lengths. Rows that repeat a
    vec_id are one vector, the smallest by label and components, and get the
    same result each.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.select("vec_id", "embedding", "label")
    valid = (vectors.where(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
             .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*"))
    found = compared(valid, min_cosine, tile_rows).checkpoint()
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    chained = connected_components(found, "vec_id", "joined").withColumnRenamed("vertex", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").join(links, "vec_id", "left").join(chained, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))
