"""Running state per finding from the change stream, and counts per audit.

A finding's state is its last change by (event_ts, change_id), so neither the
order nor the grouping of arrivals matters. It is kept by built-in streaming
operators: change ids already seen are dropped, and a maximum per finding is
held in the state store. Every change id is remembered, since a delivery may
be repeated or picked up late at any time; the store keeps its data on disk,
not in executor memory. Each micro-batch writes the states it touched as a
folder of its own, so a replayed batch rewrites just that folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from auditlake.functions import normalise_status
from auditlake.operators import latest_per_key
from auditlake.schemas import CHANGE_FEED_SCHEMA
from auditlake.sources.files import path_exists

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

STATE = ["last", "audits", "applied_changes"]
COUNTS = ["open_findings", "in_progress", "closed"]

# Every so many micro-batches, the rows written so far are folded into one
# snapshot, which later reads start from.
SNAPSHOT_BATCHES = 20


def change_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream of Parquet deliveries under ``source``."""
    reader = spark.readStream.schema(CHANGE_FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def finding_last_changes(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per finding: its last change, the audits that its
    changes name and the number of distinct changes applied."""
    last = F.max(F.struct("event_ts", "change_id", "op", normalise_status("finding_status").alias("status"), "audit_id"))
    return (stream.dropDuplicates(["change_id"]).groupBy("finding_id")
            .agg(last.alias("last"), F.collect_set("audit_id").alias("audits"),
                 F.count(F.lit(1)).cast("long").alias("applied_changes")))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Let streams started within keep their state on disk, not in memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, DISK_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def _run(spark: SparkSession, source: str, checkpoint: str, files_per_trigger: int | None,
         write: Callable[[DataFrame, int], None]) -> None:
    """Hand the touched findings of every available delivery to ``write`` and stop."""
    with state_on_disk(spark):
        updates = finding_last_changes(change_stream(spark, source, files_per_trigger))
        query = (updates.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                 .outputMode("update").trigger(availableNow=True).start())
        query.awaitTermination()


def _complete(spark: SparkSession, table: str, kind: str) -> list[int]:
    """Numbers of the completely written folders ``<kind>=<n>`` of a table."""
    if not path_exists(spark, table):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    names = [s.getPath().getName() for s in p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)]
    return sorted(int(n.partition("=")[2]) for n in names if n.startswith(f"{kind}=") and path_exists(spark, f"{table}/{n}/_SUCCESS"))


def _rows(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """Rows of a table as of the start of batch ``before``: the newest snapshot
    and the batches after it. None when nothing was written."""
    def earlier(n: int) -> bool:
        return before is None or n < before

    start = max([n for n in _complete(spark, table, "snapshot") if earlier(n)], default=None)
    parts = [f"{table}/batch={n}" for n in _complete(spark, table, "batch") if earlier(n) and (start is None or n > start)]
    if start is not None:
        parts.append(f"{table}/snapshot={start}")
    return spark.read.parquet(*parts) if parts else None


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, "finding_id", [F.col("applied_changes")], STATE)


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("audit_id").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])


def _append(spark: SparkSession, table: str, batch_id: int, rows: DataFrame, fold: Callable[[DataFrame], DataFrame]) -> None:
    """Write the rows of one batch, and a snapshot when one is due."""
    rows.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
    if (batch_id + 1) % SNAPSHOT_BATCHES == 0:
        fold(_rows(spark, table, batch_id + 1)).write.mode("overwrite").parquet(f"{table}/snapshot={batch_id}")


def run_findings_state_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              files_per_trigger: int | None = None) -> None:
    """Process every delivery available under ``source`` and stop.

    The state of the findings that a micro-batch touched is written to the
    table at ``sink``; a finding's current state is its row with the most
    applied changes. Rerunning on the same checkpoint resumes where the last
    run stopped.
    """
    _run(spark, source, checkpoint, files_per_trigger,
         lambda batch, batch_id: _append(spark, sink, batch_id, batch.select("finding_id", *STATE), _latest))


def read_finding_state(spark: SparkSession, sink: str) -> DataFrame:
    """Current state per finding from the written state rows."""
    return _latest(_rows(spark, sink)).select(
        "finding_id", F.col("last.op").alias("op"), F.col("last.change_id").alias("change_id"),
        F.col("last.event_ts").alias("event_ts"), F.col("last.status").alias("finding_status"),
        (F.col("last.op") == "DELETE").alias("is_deleted"), "applied_changes")


def _counted(last: str, sign: int) -> Column:
    """What a finding with this last change adds to its audit's counts; an
    array without elements for a deleted finding and one without an audit."""
    def one(status: str) -> Column:
        return F.when(F.col(f"{last}.status") == status, sign).otherwise(0)

    row = F.struct(F.col(f"{last}.audit_id").alias("audit_id"), one("Open").alias("open_findings"),
                   one("In Progress").alias("in_progress"), one("Closed").alias("closed"))
    counts = F.col(f"{last}.audit_id").isNotNull() & (F.col(f"{last}.op") != "DELETE")
    return F.when(counts, F.array(row)).otherwise(F.array())


def count_changes(now: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Differences to the counts per audit when findings go from their earlier
    state to the one they have now. Every audit that a finding's changes name
    gets a row, if only of zeros."""
    if earlier is None:
        both = now.withColumn("was", F.lit(None).cast(now.schema["last"].dataType))
    else:
        touched = earlier.join(now.select("finding_id"), "finding_id", "left_semi")
        both = now.join(_latest(touched).select("finding_id", F.col("last").alias("was")), "finding_id", "left")
    named = F.transform("audits", lambda a: F.struct(a.alias("audit_id"), *[F.lit(0).alias(c) for c in COUNTS]))
    return _summed(both.select(F.explode(F.concat(_counted("last", 1), _counted("was", -1), named)).alias("x")).select("x.*"))


def run_open_findings_per_audit_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                                       files_per_trigger: int | None = None) -> None:
    """Keep open, in-progress and closed finding counts per audit.

    Each micro-batch writes the states of the findings it touched, looks up
    the states they had before, and writes the differences per audit, so its
    cost follows the findings it touched. A replayed batch rewrites the same
    folders from the same earlier ones, so counts stay exact over restarts.
    """
    states, counts = f"{table}/states", f"{table}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        _append(spark, states, batch_id, batch.select("finding_id", *STATE), _latest)
        now = spark.read.parquet(f"{states}/batch={batch_id}")
        _append(spark, counts, batch_id, count_changes(now, _rows(spark, states, batch_id)), _summed)

    _run(spark, source, checkpoint, files_per_trigger, write)


def read_open_findings_per_audit(spark: SparkSession, table: str) -> DataFrame:
    """Current counts of every audit that any change names."""
    return _summed(_rows(spark, f"{table}/counts"))
