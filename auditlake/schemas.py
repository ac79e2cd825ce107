"""Table layouts, category vocabularies and look-back bands.

Every raw extract column is text; the silver layer types dates and scores.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of the six raw extracts (and of their bronze tables, before
# the lineage columns).
RAW_COLUMNS: dict[str, list[str]] = {
    "auditable_entities": [
        "entity_id", "entity_name", "entity_type", "business_unit", "region",
        "status", "owner", "created_date", "updated_date",
    ],
    "auditors": ["auditor_id", "auditor_name", "email", "team", "manager", "status"],
    "audits": [
        "audit_id", "entity_id", "audit_name", "audit_type", "audit_status",
        "planned_start_date", "actual_start_date", "actual_end_date",
        "audit_rating", "lead_auditor_id", "created_date", "updated_date",
    ],
    "findings": [
        "finding_id", "audit_id", "finding_title", "finding_description",
        "finding_status", "finding_severity", "finding_rag_status",
        "opened_date", "due_date", "closed_date", "owner", "created_date",
        "updated_date",
    ],
    "audit_risks": [
        "audit_risk_id", "audit_id", "risk_id", "risk_name", "risk_category",
        "risk_rating", "risk_score", "assessment_date", "created_date",
        "updated_date",
    ],
    "finding_risks": [
        "finding_risk_id", "finding_id", "risk_id", "risk_name", "risk_category",
        "risk_rating", "risk_score", "assessment_date", "created_date",
        "updated_date",
    ],
}

# The six sources of one ingest batch, in landing order.
SOURCES: list[str] = list(RAW_COLUMNS)

# Primary key column of each extract (its first column).
KEYS: dict[str, str] = {name: cols[0] for name, cols in RAW_COLUMNS.items()}

# Lineage columns appended to every bronze row, in this order.
LINEAGE_COLUMNS: list[str] = ["_source_file", "_load_timestamp", "_batch_id", "_source_row_num"]

# Columns of the ingest log, one row per batch and source.
INGEST_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("load_timestamp", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("rows_received", T.LongType()),
    T.StructField("status", T.StringType()),
])

# Columns of the findings change feed.
CHANGE_FEED_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("finding_id", T.StringType()),
    T.StructField("audit_id", T.StringType()),
    T.StructField("finding_status", T.StringType()),
    T.StructField("finding_severity", T.StringType()),
    T.StructField("finding_rag_status", T.StringType()),
    T.StructField("due_date", T.StringType()),
    T.StructField("closed_date", T.StringType()),
    T.StructField("owner", T.StringType()),
])


def raw_schema(name: str) -> T.StructType:
    """All-text schema of a raw extract."""
    return T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS[name]])


# Category vocabularies. Keys are the trimmed, upper-cased raw spelling;
# anything else (NULL included) normalises to UNKNOWN.
UNKNOWN = "Unknown"

RAG_ALIASES: dict[str, str] = {
    "AMBER": "Amber", "A": "Amber", "AMBER FLAG": "Amber",
    "GREEN": "Green", "G": "Green",
    "RED": "Red", "R": "Red",
}

STATUS_CODES: dict[str, str] = {
    "OPEN": "Open", "IN PROGRESS": "In Progress", "CLOSED": "Closed",
}

SEVERITY_CODES: dict[str, str] = {
    "CRITICAL": "Critical", "HIGH": "High", "MEDIUM": "Medium", "LOW": "Low",
}

# Look-back bands by age in days (reporting date minus assessment date).
# Both ends are inclusive; None means unbounded. Ages 90 and 180 fall in
# two bands, 271-359 and over 450 in none.
BANDS: dict[str, tuple[int | None, int | None]] = {
    "current": (None, 90),
    "3m": (90, 180),
    "6m": (180, 270),
    "12m": (360, 450),
}

# A risk is high when any of its scores reaches this value.
HIGH_RISK_SCORE = 8.0

# The rounded 3-month change must pass this magnitude to count as a trend.
TREND_THRESHOLD = 0.5
