"""Exact top-k inner products with a bit-sliced index.

A vector component is an attribute with small integer values; slice i of an
attribute is a bitmap over a block of rows that holds bit i of its value. The
score of a query with every row of the block is a sum of shifted attributes,
added slice by slice with bitmap arithmetic for 64 rows a machine word. The
best rows are picked from the most significant slice of the sum downward;
rows that tie at the boundary are settled by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

# Factor that turns a component into an integer.
SCALE = 64
TOP = 20

# Rows in a block of the index, and queries that one task puts to it.
BLOCK_ROWS = 32_768
BLOCK_QUERIES = 1_024

RESULT = "query_id {id}, vec_id {id}, score long"


def quantised(vector: str | Column, scale: int = SCALE) -> Column:
    """Components as floor(scale * x), x as double; NULL for a vector that is
    NULL or holds NULL or non-finite components."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(v, lambda x: F.floor(x.cast("double") * scale)))


class BitSlicedIndex:
    """Slices of the attributes of a block of rows.

    Values are kept in two's complement with ``width`` bits, enough for every
    score: ``slices[d, i]`` is the bitmap of bit i of attribute d. Beyond an
    attribute's own bits its sign repeats, so only ``own`` of them are stored.
    """

    def __init__(self, values: np.ndarray, largest_query: int) -> None:
        self.values = values
        rows, dims = values.shape
        most = int(np.abs(values).max(initial=0))
        self.own = most.bit_length() + 1
        self.width = (most * largest_query * max(dims, 1)).bit_length() + 2
        self.words = -(-rows // 64)
        padded = np.zeros((dims, self.words * 64), np.int64)
        padded[:, :rows] = values.T
        bits = (padded[:, None, :] >> np.arange(self.own)[None, :, None]) & 1
        self.slices = np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)
        self.rows = np.packbits(np.arange(self.words * 64) < rows, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Slices of the inner products of a query with all rows.

        Bit b of a query component adds the attribute shifted by b slices. A
        negative component adds the complement, and one for each such term.
        Terms with the same shift are added first, while their sums are
        narrow; a carry-save adder takes two more terms at a time.
        """
        total, ones = None, 0
        magnitude = np.abs(query)
        for shift in reversed(range(int(magnitude.max(initial=0)).bit_length())):
            terms = np.flatnonzero(magnitude >> shift & 1)
            negative = query[terms] < 0
            ones = 2 * ones + int(negative.sum())
            part = self._sum(terms, negative)
            if total is None:
                total = part
            else:
                total = np.concatenate([np.zeros((1, self.words), np.uint64), total])[:self.width]
                total = self._add(total, part)
        if total is None:
            return np.zeros((self.width, self.words), np.uint64)
        total = self._stretched(total, self.width)
        constant = np.array([np.uint64(2**64 - 1) if ones >> i & 1 else np.uint64(0) for i in range(self.width)])
        return self._add(total, np.broadcast_to(constant[:, None], total.shape))

    def _sum(self, terms: np.ndarray, negative: np.ndarray) -> np.ndarray:
        width = min(self.own + len(terms).bit_length(), self.width)
        save, carry, term, either, both = np.zeros((5, width, self.words), np.uint64)
        for d, minus in zip(terms, negative):
            own = ~self.slices[d] if minus else self.slices[d]
            term[:self.own], term[self.own:] = own, own[-1]
            np.bitwise_xor(save, carry, out=either)
            np.bitwise_and(save, carry, out=both)
            np.bitwise_xor(either, term, out=save)
            np.bitwise_and(either, term, out=either)
            np.bitwise_or(both[:-1], either[:-1], out=carry[1:])
        return self._add(save, carry, width)

    @staticmethod
    def _stretched(x: np.ndarray, width: int) -> np.ndarray:
        return x if len(x) >= width else np.concatenate([x, np.repeat(x[-1:], width - len(x), axis=0)])

    def _add(self, x: np.ndarray, y: np.ndarray, width: int = 0) -> np.ndarray:
        """Sum of two numbers, with a slice more than they have unless ``width`` is given."""
        width = width or min(max(len(x), len(y)) + 1, self.width)
        x, y = self._stretched(x, width)[:width], self._stretched(y, width)[:width]
        either, both = x ^ y, x & y
        out, carry = np.empty_like(either), np.zeros(self.words, np.uint64)
        for i in range(width):
            np.bitwise_xor(either[i], carry, out=out[i])
            carry = both[i] | either[i] & carry
        return out

    def top(self, query: np.ndarray, k: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers (ascending) of the ``k`` best rows among the bitmap
        ``allowed`` and their scores; among rows that tie at the boundary the
        first ones are taken."""
        sums = self.scores(query)
        sure, open_rows = np.zeros(self.words, np.uint64), allowed & self.rows
        for i in reversed(range(self.width)):
            # The highest slice is the sign: rows without it are the larger ones.
            better = open_rows & (~sums[i] if i == self.width - 1 else sums[i])
            n = int(np.bitwise_count(sure | better).sum())
            if n > k:
                open_rows = better
            else:
                sure |= better
                open_rows = open_rows & ~better
                if n == k:
                    break
        best = np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little"))
        if len(best) < k:
            ties = np.flatnonzero(np.unpackbits(open_rows.view(np.uint8), bitorder="little"))
            best = np.sort(np.concatenate([best, ties[:k - len(best)]]))
        return best, self.values[best] @ query


def top_scores(vectors: DataFrame, is_query: Column, k: int = TOP, scale: int = SCALE,
               block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``embedding``) with the
    highest integer inner product for every row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go
    to the smaller vec_id, a query never finds its own id, and fewer rows than
    ``k`` are all returned. Vectors that are NULL or hold NULL or non-finite
    components, and rows without an id, take no part. Vectors are compared with
    those of their own length. Rows that repeat a vec_id are one vector, the
    one with the smallest components.

    Rows are dealt to blocks, and blocks of queries are put to each of them;
    a task holds one block of both, and each block returns ``k`` rows a query.
    """
    usable = (vectors.select("vec_id", quantised("embedding", scale).alias("v"), is_query.alias("asks"))
              .where("v IS NOT NULL AND vec_id IS NOT NULL")
              .groupBy("vec_id").agg(F.min(F.struct("v", "asks")).alias("x")).select("vec_id", "x.*", F.size("x.v").alias("dims")))
    counts = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    row_blocks, query_blocks = -(-counts[0] // block_rows) or 1, -(-counts[1] // block_queries) or 1

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select("vec_id", "v", "dims", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    keys = ["dims", "row_block", "query_block"]
    rows = dealt(usable, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys)
    queries = dealt(usable.where("asks"), "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        block = block.sort_values("vec_id", ignore_index=True)
        ids, wanted = block["vec_id"].to_numpy(), np.array(asked["v"].to_list(), np.int64)
        index = BitSlicedIndex(np.array(block["v"].to_list(), np.int64), int(np.abs(wanted).max(initial=0)))
        own, out = np.searchsorted(ids, asked["vec_id"].to_numpy()), []
        for query_id, query, at in zip(asked["vec_id"], wanted, own):
            allowed = index.rows.copy()
            if at < len(ids) and ids[at] == query_id:
                allowed[at // 64] &= ~(np.uint64(1) << np.uint64(at % 64))
            best, scores = index.top(query, k, allowed)
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": scores}))
        return pd.concat(out, ignore_index=True)

    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = queries.cogroup(rows).applyInPandas(search, RESULT.format(id=kind))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
