"""A small hand-made audit data set (reporting date 2025-06-30) whose rows
reach every alias, Unknown and reject branch, every band edge, orphans and
ties. Names and ids are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from auditlake.schemas import RAW_COLUMNS

AS_OF = dt.date(2025, 6, 30)
BATCH = "B-T"
LOAD_TS = "2025-06-30T00:00:00"


def _ago(days: int) -> str:
    return (AS_OF - dt.timedelta(days=days)).isoformat()


ENTITIES = [
    ("E1", "Entity One", "Process", "Risk", "EMEA", "Active", "o", "2024-01-01", "2025-06-01"),
    ("E2", "Entity Two", "Process", "Operations", "APAC", "Active", "o", "2024-01-01", "2025-06-01"),
    ("E3", "Entity Three", "Process", "Risk", "APAC", "Active", "o", "2024-01-01", "2025-06-01"),
    ("E4", "Entity Four", "Process", "Risk", "EMEA", "Active", "o", "2024-01-01", "2025-06-01"),
]
AUDITORS = [("U1", "Auditor One", "u1@example.invalid", "Team", "Boss", "Active")]


def _audit(aid, eid, status, rating, end, lead):
    return (aid, eid, f"{aid} Review", "Internal", status, "2025-01-01", "2025-01-01", end, rating,
            lead, "2024-12-01", "2025-06-01")


AUDITS = [
    _audit("A1", "E1", "Completed", "Satisfactory", "2025-03-01", "U1"),
    _audit("A2", "E1", "Cancelled", "Unsatisfactory", "2025-07-15", "U9"),
    _audit("A3", "E2", "Completed", "Needs Improvement", None, "U1"),
    _audit("A4", "E4", "Completed", "Satisfactory", "2025-05-01", "U1"),
    _audit("A5", "E4", "Completed", "Unsatisfactory", "2025-05-01", "U1"),
    _audit("A6", "E9", "Completed", "Satisfactory", "2025-01-01", "U1"),
]


def _finding(fid, aid, status, sev, rag, opened, due, closed):
    return (fid, aid, f"Title {fid}", "Description.", status, sev, rag, opened, due, closed,
            "Owner", opened, "2025-06-01")


FINDINGS = [
    _finding("F1", "A1", " open ", "high", " amber flag ", "2025-06-01", "2025-06-29", None),
    _finding("F2", "A2", "In Progress", "LOW", "a", "2025-06-10", "2025-06-30", None),
    _finding("F3", "A1", "CLOSED", "Critical", "Amber", "2025-01-01", "2025-02-01", "2025-01-01"),
    _finding("F4", "A3", "reopened", None, "yellow", "2025-05-31", "2025-06-15", None),
    _finding("F5", "A3", "Closed", "Medium", "G", "2025-06-20", "2025-06-25", "n/a"),
    _finding("F6", "A3", "Open", "Low", "r", "2025-07-05", None, None),
    _finding("F7", "A6", "Open", "Low", "Amber", "2025-06-29", "2025-07-29", None),
    _finding("F8", "A1", "Closed", "Low", "Amber", "2025-03-10", "2025-04-10", "2025-03-09"),
    _finding("F9", "A1", "Open", "Low", "Amber", "2025-02-30", "2025-04-10", None),
    _finding("F10", None, "Open", "Low", "Amber", "2025-06-01", "2025-07-01", None),
    _finding(None, "A1", "Open", "Low", "Amber", "2025-06-01", "2025-07-01", None),
]


def _risk(rid, parent, risk, score, age):
    return (rid, parent, risk, f"Name {risk}", "Operational", "High", score, _ago(age), _ago(age),
            "2025-06-01")


AUDIT_RISKS = [
    _risk("AR1", "A1", "R1", "8.0", 90),
    _risk("AR2", "A1", "R2", "4.0", 180),
    _risk("AR3", "A2", "R1", "9.0", -3),
    _risk("AR4", "A1", "R3", "2.0", 300),
    _risk("AR5", "A1", "R4", "5.0", 450),
    _risk("AR6", "A1", "R5", "9.5", 451),
    _risk("AR7", "A3", "R1", "3.0", 10),
    _risk("AR8", "A3", "R2", "7.75", 91),
    _risk("AR9", "A4", "R1", "5.5", 0),
    _risk("AR10", "A4", "R1", "5.0", 100),
]
FINDING_RISKS = [
    _risk("FR1", "F1", "R6", "7.0", 30),
    _risk("FR2", "F1", "R2", "6.0", 270),
    _risk("FR3", "F8", "R7", "10.0", 1),
]

TABLES = {
    "auditable_entities": ENTITIES, "auditors": AUDITORS, "audits": AUDITS,
    "findings": FINDINGS, "audit_risks": AUDIT_RISKS, "finding_risks": FINDING_RISKS,
}


def raw_frames(spark: SparkSession, overrides: dict[str, list] | None = None) -> dict[str, DataFrame]:
    """The fixture tables as all-text raw extracts."""
    tables = dict(TABLES, **(overrides or {}))
    return {t: spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS[t]))
            for t, rows in tables.items()}


def bronze_frames(spark: SparkSession, overrides: dict[str, list] | None = None) -> dict[str, DataFrame]:
    """The fixture tables as bronze rows with lineage columns."""
    from pyspark.sql import functions as F
    out = {}
    for t, df in raw_frames(spark, overrides).items():
        out[t] = (df.withColumn("_source_row_num", F.monotonically_increasing_id() + 1)
                  .withColumns({"_source_file": F.lit(t), "_load_timestamp": F.lit(LOAD_TS),
                                "_batch_id": F.lit(BATCH)}))
    return out
