"""Tell rows by their key where they are read, with a table of fixed size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Bits of the whole table, and those in one bitmap of Spark.
FILTER_BITS = 1 << 27
BITMAP_BITS = 32_768


def with_key_marks(rows: DataFrame, hashed: Column, keys: DataFrame, mark: str) -> DataFrame:
    """``rows`` with a boolean column ``mark``: true for every row whose
    ``hashed`` key (a long) is in the one column of ``keys``, and false for
    most others.

    The keys become a table of ``FILTER_BITS`` bits at most, however many
    they are, which every task gets a copy of. So no row moves, and what has
    to be exact is left to do for the marked rows alone.
    """
    bit = F.pmod(F.col(keys.columns[0]), F.lit(FILTER_BITS))
    bitmaps = (keys.select(F.floor(bit / BITMAP_BITS).alias("__part"), (bit % BITMAP_BITS).alias("__bit"))
               .groupBy("__part").agg(F.bitmap_construct_agg("__bit").alias("__bits")))
    at = F.pmod(hashed, F.lit(FILTER_BITS))
    byte = F.substring("__bits", F.floor(F.col("__at") % BITMAP_BITS / 8).cast("int") + 1, F.lit(1))
    found = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (F.col("__at") % 8).cast("int")) == 1
    return (rows.withColumn("__at", at).withColumn("__part", F.floor(F.col("__at") / BITMAP_BITS))
            .join(F.broadcast(bitmaps), "__part", "left").withColumn(mark, F.coalesce(found, F.lit(False)))
            .select(*rows.columns, mark))
