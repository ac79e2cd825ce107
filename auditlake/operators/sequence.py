"""Previous and next rows within a key, without gathering a key in one task.

A window partitioned by the key alone sends every row of a key to one
task. Here each key's rows are cut into pieces by an expression that never
decreases along the order (for example the hour of an event time), so a
key with very many rows spans many pieces. Neighbours are found within each
(key, piece) with a window, and the rows at piece edges take their
neighbour from a table with one row per (key, piece): its first row, its
last row and its last non-NULL values. Pieces are a pure function of the
row, so every pass sees the same pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def with_neighbours(df: DataFrame, key: str, order: Sequence[str], piece: Column,
                    nxt: dict[str, str] | None = None, prev: dict[str, str] | None = None,
                    prev_non_null: dict[str, str] | None = None,
                    position: str | None = None) -> DataFrame:
    """Add, for each ``out: src`` pair, the value of ``src`` in the next row
    (``nxt``), the previous row (``prev``) or the latest earlier row where it
    is not NULL (``prev_non_null``) of the same key, rows ordered by
    ``order`` (which must be unique within a key). ``piece`` must not
    decrease along ``order`` within a key. With ``position``, also add the
    row's place 1..n within its key: its place within its piece plus the
    rows of the key's earlier pieces."""
    nxt, prev, prev_non_null = nxt or {}, prev or {}, prev_non_null or {}
    ranged = df.withColumn("__piece", piece)
    w = Window.partitionBy(key, "__piece").orderBy(*order)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    inner = {f"__n_{o}": F.lead(s).over(w) for o, s in nxt.items()}
    inner.update({f"__p_{o}": F.lag(s).over(w) for o, s in prev.items()})
    inner.update({f"__l_{o}": F.last(s, ignorenulls=True).over(earlier) for o, s in prev_non_null.items()})
    inner["__is_last"] = F.lead(F.lit(1)).over(w).isNull()
    inner["__is_first"] = F.lag(F.lit(1)).over(w).isNull()
    if position:
        inner["__rn"] = F.row_number().over(w)
    within = ranged.withColumns(inner)

    def ordered(values: dict[str, str]) -> Column:
        return F.struct(*[F.col(c) for c in order], *[F.col(s).alias(o) for o, s in values.items()])

    aggs = [F.min(ordered(nxt)).alias("__head"), F.max(ordered(prev)).alias("__tail")]
    aggs += [F.max(F.when(F.col(s).isNotNull(), F.struct(*[F.col(c) for c in order], F.col(s).alias("v"))))
             .alias(f"__nn_{o}") for o, s in prev_non_null.items()]
    aggs.append(F.count(F.lit(1)).alias("__rows"))
    groups = within.groupBy(key, "__piece").agg(*aggs)
    gw = Window.partitionBy(key).orderBy("__piece")
    before = gw.rowsBetween(Window.unboundedPreceding, -1)
    edges = groups.select(
        key, "__piece",
        F.lead("__head").over(gw).alias("__next_head"),
        F.lag("__tail").over(gw).alias("__prev_tail"),
        *[F.last(F.col(f"__nn_{o}.v"), ignorenulls=True).over(before).alias(f"__carry_{o}")
          for o in prev_non_null],
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    joined = within.join(edges, [key, "__piece"])
    out = {o: F.when(F.col("__is_last"), F.col(f"__next_head.{o}")).otherwise(F.col(f"__n_{o}"))
           for o in nxt}
    out.update({o: F.when(F.col("__is_first"), F.col(f"__prev_tail.{o}")).otherwise(F.col(f"__p_{o}"))
                for o in prev})
    out.update({o: F.coalesce(F.col(f"__l_{o}"), F.col(f"__carry_{o}")) for o in prev_non_null})
    if position:
        out[position] = (F.col("__offset") + F.col("__rn")).cast("long")
    helper = [c for c in joined.columns if c not in df.columns]
    return joined.withColumns(out).drop(*helper)
