"""Alerts on findings that a change leaves critical and not closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from auditlake.functions import normalise_severity, normalise_status
from auditlake.streaming.finding_state import change_stream, state_on_disk


def critical_changes(changes: DataFrame, audits: DataFrame, auditors: DataFrame) -> DataFrame:
    """One row per change that calls for an alert, with the lead auditor to
    tell; ``changes`` may be a stream.

    That is every INSERT or UPDATE after which the finding is critical and not
    closed. ``audits`` and ``auditors`` have one row per key. An alert whose
    audit or auditor is unknown has NULLs there. Only the ids of alerts are
    remembered, to tell repeated deliveries however late they come.
    """
    critical = changes.where((F.col("op") != "DELETE") & (normalise_severity("finding_severity") == "Critical")
                             & (normalise_status("finding_status") != "Closed"))
    return (critical.dropDuplicates(["change_id"]).select("change_id", "finding_id", "event_ts", "audit_id")
            .join(audits.select("audit_id", "entity_id", "lead_auditor_id"), "audit_id", "left")
            .join(auditors.select(F.col("auditor_id").alias("lead_auditor_id"), F.col("auditor_name").alias("lead_auditor_name"),
                                  F.col("email").alias("lead_auditor_email")), "lead_auditor_id", "left")
            .select("change_id", "finding_id", "event_ts", "audit_id", "entity_id", "lead_auditor_id",
                    "lead_auditor_name", "lead_auditor_email"))


def run_critical_finding_alerts(spark: SparkSession, source: str, audits: DataFrame, auditors: DataFrame, sink: str,
                                checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Write the alerts of every delivery available under ``source`` and stop.

    ``audits`` and ``auditors`` are tables read from files, as ``critical_changes`` takes them.
    Each micro-batch adds files to the table at ``sink`` and then lists them in
    its log, so a batch that is repeated after a stop adds nothing twice.
    Rerunning on the same checkpoint resumes where the last run stopped.
    """
    with state_on_disk(spark):
        alerts = critical_changes(change_stream(spark, source, files_per_trigger), audits, auditors)
        query = (alerts.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
                 .outputMode("append").trigger(availableNow=True).start())
        query.awaitTermination()
