"""Row-level lineage for landed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def stamp_lineage(df: DataFrame, source: str, batch_id: str, load_ts: str) -> DataFrame:
    """Append the source name, load time and batch id of one landing batch.
    One id and one load time serve every row of the batch."""
    return df.withColumns({
        "_source_file": F.lit(source),
        "_load_timestamp": F.lit(load_ts),
        "_batch_id": F.lit(batch_id),
    })


def source_row_number(df: DataFrame, name: str = "_source_row_num") -> tuple[DataFrame, DataFrame]:
    """Number the rows of a file scan 1..N in file order, without gaps.

    ``df`` must be a scan straight off files. Each row's split is known from
    its file path and block start; within a split, rows keep their scan order
    and ``monotonically_increasing_id`` grows by one per row. A first pass
    counts the rows of every split; a running total over that small split
    table (one row per file split, not per data row) gives each split's
    offset, which every task gets a copy of, so no data row moves. Files are taken in path order, so a folder
    of part files numbers like the single file it was cut from.

    Returns the numbered frame and the split table (file, block, rows); the
    sum of its ``rows`` is the row count of the scan.
    """
    base = df.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    splits = base.groupBy("__file", "__block").agg(
        F.count(F.lit(1)).alias("__rows"), F.min("__mid").alias("__first"))
    before = Window.orderBy("__file", "__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("__offset", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
    numbered = (base.join(F.broadcast(offsets.select("__file", "__block", "__first", "__offset")), ["__file", "__block"])
                .withColumn(name, F.col("__offset") + F.col("__mid") - F.col("__first") + 1)
                .drop("__file", "__block", "__mid", "__first", "__offset"))
    return numbered, splits.select(F.col("__file").alias("file"), F.col("__block").alias("block"),
                                   F.col("__rows").alias("rows"))
