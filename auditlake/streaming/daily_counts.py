"""Changes per UTC event day and operation, kept up to date from the
change stream.

Every micro-batch appends its (day, op, change, finding) keys to a key
table partitioned by event day, then recounts only the days the batch
touched (partition pruning keeps that to those days' keys) and replaces
those day partitions of the counts table. Distinct counts make a replayed
batch harmless, and late changes simply touch an older day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from auditlake.functions import utc_day
from auditlake.streaming.finding_state import change_stream


def run_daily_change_counts_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                                   files_per_trigger: int | None = None) -> None:
    """Process every delivery available under ``source`` and stop."""
    keys_path = f"{table}/keys"
    counts_path = f"{table}/counts"

    def merge(batch: DataFrame, batch_id: int) -> None:
        keys = (batch.select(utc_day("event_ts").alias("event_day"), "op", "change_id", "finding_id")
                .dropDuplicates(["change_id"]))
        keys = keys.persist()
        keys.write.mode("append").partitionBy("event_day").parquet(keys_path)
        days = [r.event_day for r in keys.select("event_day").distinct().collect()]
        keys.unpersist()
        if not days:
            return
        touched = (spark.read.parquet(keys_path).where(F.col("event_day").isin(days))
                   .groupBy("event_day", "op")
                   .agg(F.count_distinct("change_id").cast("long").alias("changes"),
                        F.count_distinct("finding_id").cast("long").alias("findings")))
        (touched.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_day").parquet(counts_path))

    stream = change_stream(spark, source, files_per_trigger)
    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_daily_change_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current totals per event day and operation."""
    return spark.read.parquet(f"{table}/counts").select("event_day", "op", "changes", "findings")
