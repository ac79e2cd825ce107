"""Landing of the change feed's CSV files in bronze as they arrive.

A stream finds new files; their rows are read as a batch, so that one large
file is shared by many tasks. Each file's rows form a partition of the bronze
table and of the quarantine. A file counts as landed once it is in the ingest
log, which comes last: after a stop, a file that is not in the log is written
again over what it left, and one that is in the log is skipped, however often it
is delivered.
"""

from __future__ import annotations

import csv
import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from auditlake.plans.bronze import SUCCESS, ingest_log
from auditlake.schemas import CHANGE_FEED_SCHEMA, INGEST_LOG_SCHEMA, LINEAGE_COLUMNS, SOURCES
from auditlake.sources import Lake, append_rows, csv_records, parsed_records, path_exists

FEED = "finding_updates"
FEED_COLUMNS = [f.name for f in CHANGE_FEED_SCHEMA]
LINEAGE = "_source_file string, _load_timestamp string, _batch_id string, _source_row_num bigint"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _source_name(path: Column) -> Column:
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.csv$", "")


def value_count(record: Column) -> Column:
    """Number of values in a CSV record: separators outside quotes, plus one."""
    bare = F.regexp_replace(record, '"[^"]*"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def _write_per_file(rows: DataFrame, path: str) -> None:
    """Write rows so that each file named in them has a partition of its own,
    replacing that file's earlier rows and no others."""
    (rows.hint("rebalance", "_source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_source_file").parquet(path))


def land_feed_files(files: DataFrame, lake: Lake) -> None:
    """Land the files listed in ``files`` (``path``) that are not in the ingest
    log yet. Columns go by each file's own header; one that the feed has and a
    header lacks is NULL. Rows with fewer values than their header go to
    quarantine as text."""
    spark = files.sparkSession
    listed = {r.source: r.path for r in files.select("path", _source_name(F.col("path")).alias("source")).collect()}
    if path_exists(spark, lake.ingest_log):
        for r in ingest_log(spark, lake).where(F.col("source").isin(list(listed))).select("source").distinct().collect():
            del listed[r.source]
    if not listed:
        return
    batch_id, load_ts = str(uuid.uuid4()), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()
    records = csv_records(spark, list(listed.values())).select(
        _source_name(F.col("file")).alias("_source_file"), F.lit(load_ts).alias("_load_timestamp"),
        F.lit(batch_id).alias("_batch_id"), F.col("file_row").alias("_source_row_num"), "value").persist()
    headers: dict[str, list[str]] = {}
    for r in records.where("_source_row_num = 0").select("_source_file", "value").collect():
        headers.setdefault(r.value.rstrip("\r"), []).append(r._source_file)
    bronze = rejected = None
    for header, sources in headers.items():
        names = next(csv.reader([header]))
        rows = records.where((F.col("_source_row_num") > 0) & F.col("_source_file").isin(sources))
        short = value_count(F.col("value")) < len(names)
        parsed = rows.where(~short).withColumn("row", parsed_records("value", names)).select(
            *[(F.col("row")[c] if c in names else F.lit(None).cast("string")).alias(c) for c in FEED_COLUMNS], *LINEAGE_COLUMNS)
        broken = rows.where(short).select(F.col("value").alias("record"), *LINEAGE_COLUMNS)
        bronze, rejected = (parsed, broken) if bronze is None else (bronze.unionByName(parsed), rejected.unionByName(broken))
    if bronze is not None:
        _write_per_file(bronze, lake.bronze(FEED))
        _write_per_file(rejected, lake.quarantine(FEED))
    received = {r._source_file: r["count"] for r in records.where("_source_row_num > 0").groupBy("_source_file").count().collect()}
    records.unpersist()
    entries = [(batch_id, load_ts, s, received.get(s, 0), SUCCESS) for s in sorted(listed)]
    append_rows(spark.createDataFrame(entries, INGEST_LOG_SCHEMA).coalesce(1), lake.ingest_log)


def run_change_feed_landing(spark: SparkSession, source: str, lake: Lake, checkpoint: str,
                            files_per_trigger: int = 200) -> None:
    """Land every CSV file available under ``source`` and stop.

    Rerunning on the same checkpoint looks at new files only; with a new
    checkpoint, files in the ingest log are still skipped. Files have to appear
    under ``source`` whole, as by a move."""
    found = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
             .options(pathGlobFilter="*.csv", maxFilesPerTrigger=files_per_trigger, maxFileAge="36500d")
             .load(source).select("path"))
    query = (found.writeStream.foreachBatch(lambda files, _: land_feed_files(files, lake))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_landed_feed(spark: SparkSession, lake: Lake) -> DataFrame:
    """The bronze table of the change feed, as text with lineage columns."""
    columns = ", ".join(f"{c} string" for c in FEED_COLUMNS)
    return spark.read.schema(f"{columns}, {LINEAGE}").parquet(lake.bronze(FEED)).select(*FEED_COLUMNS, *LINEAGE_COLUMNS)


def read_feed_rejects(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows of the change feed in quarantine, as the text of the record."""
    return spark.read.schema(f"record string, {LINEAGE}").parquet(lake.quarantine(FEED)).select("record", *LINEAGE_COLUMNS)


def feed_landing_status(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per landed file: rows received by the log, and its rows now in bronze and
    in quarantine."""
    held = (read_landed_feed(spark, lake).select("_source_file", F.lit(1).alias("kept"))
            .unionByName(read_feed_rejects(spark, lake).select("_source_file", F.lit(0).alias("kept")))
            .groupBy("_source_file").agg(F.count_if(F.col("kept") == 1).alias("bronze_rows"),
                                         F.count_if(F.col("kept") == 0).alias("rejected_rows")))
    logged = ingest_log(spark, lake).where(~F.col("source").isin(SOURCES)).select(F.col("source").alias("_source_file"), "rows_received")
    return (logged.join(held, "_source_file", "left")
            .select(F.col("_source_file").alias("source_file"), "rows_received",
                    F.coalesce("bronze_rows", F.lit(0)).cast("long").alias("bronze_rows"),
                    F.coalesce("rejected_rows", F.lit(0)).cast("long").alias("rejected_rows")))
