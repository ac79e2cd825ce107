"""Silver layer: cleansed, typed and validated tables built from bronze.

Every silver job is a single shuffle-free projection and filter over its
bronze table, so it runs as one scan stage at any scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from auditlake.functions import (
    days_open, is_overdue, normalise_rag, normalise_severity, normalise_status,
    reporting_date, trim_text, try_date, try_score, upper_code,
)
from auditlake.operators import latest_per_key
from auditlake.operators.key_filter import with_key_marks
from auditlake.schemas import KEYS, RAW_COLUMNS

CARRIED_LINEAGE = ["_batch_id", "_load_timestamp"]

SILVER_FINDINGS_COLUMNS = [
    "finding_id", "audit_id", "finding_title", "finding_description",
    "finding_status_raw", "finding_severity_raw", "finding_rag_status_raw",
    "opened_date", "due_date", "closed_date", "owner", "created_date",
    "updated_date", "_batch_id", "_load_timestamp", "finding_rag_status",
    "finding_status", "finding_severity", "days_open", "is_overdue",
]


def _text(name: str) -> Column:
    return F.col(name).cast("string")


def cleansed_findings(bronze: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Trimmed, typed and normalised findings with the derived columns,
    before validation. Keeps ``_source_row_num`` when bronze has it."""
    d = reporting_date(as_of)
    out = bronze.select(
        F.col("finding_id"),
        F.col("audit_id"),
        trim_text(_text("finding_title")).alias("finding_title"),
        trim_text(_text("finding_description")).alias("finding_description"),
        upper_code(_text("finding_status")).alias("finding_status_raw"),
        upper_code(_text("finding_severity")).alias("finding_severity_raw"),
        upper_code(_text("finding_rag_status")).alias("finding_rag_status_raw"),
        try_date("opened_date").alias("opened_date"),
        try_date("due_date").alias("due_date"),
        try_date("closed_date").alias("closed_date"),
        trim_text(_text("owner")).alias("owner"),
        try_date("created_date").alias("created_date"),
        try_date("updated_date").alias("updated_date"),
        F.col("_batch_id"),
        F.col("_load_timestamp"),
        *([F.col("_source_row_num")] if "_source_row_num" in bronze.columns else []),
    )
    out = out.withColumns({
        "finding_rag_status": normalise_rag("finding_rag_status_raw", coded=True),
        "finding_status": normalise_status("finding_status_raw", coded=True),
        "finding_severity": normalise_severity("finding_severity_raw", coded=True),
    })
    return out.withColumns({
        "days_open": days_open("opened_date", "closed_date", d),
        "is_overdue": is_overdue("finding_status", "due_date", d),
    })


def valid_findings(df: DataFrame) -> DataFrame:
    """Keep findings with an id, an audit id and an opened date that were not
    closed before they were opened."""
    return df.where(
        F.col("finding_id").isNotNull()
        & F.col("audit_id").isNotNull()
        & F.col("opened_date").isNotNull()
        & (F.col("closed_date").isNull() | (F.col("closed_date") >= F.col("opened_date")))
    )


def silver_findings(bronze: DataFrame, as_of: dt.date | str | None = None,
                    keep_row_number: bool = False) -> DataFrame:
    """Cleanse, normalise, derive and validate bronze findings.

    Ids stay as landed; title, description and owner are trimmed; the
    ``*_raw`` columns hold the trimmed upper-case spelling; RAG, status and
    severity map to their labels or 'Unknown'; dates parse leniently.
    ``days_open`` counts to the closing date or the reporting date;
    ``is_overdue`` is never NULL. Repeated rows stay. With
    ``keep_row_number`` the bronze ``_source_row_num`` is kept as a last
    column, for picking the latest version of a finding.
    """
    cols = SILVER_FINDINGS_COLUMNS + (["_source_row_num"] if keep_row_number else [])
    return valid_findings(cleansed_findings(bronze, as_of)).select(*cols)


def finding_rejects(bronze: DataFrame) -> DataFrame:
    """Bronze finding rows that silver validation drops, with the first rule
    each breaks: missing_finding_id, missing_audit_id, invalid_opened_date,
    closed_before_opened. Values are the bronze text, unchanged."""
    opened = try_date("opened_date")
    closed = try_date("closed_date")
    reason = (F.when(F.col("finding_id").isNull(), F.lit("missing_finding_id"))
              .when(F.col("audit_id").isNull(), F.lit("missing_audit_id"))
              .when(opened.isNull(), F.lit("invalid_opened_date"))
              .when(closed < opened, F.lit("closed_before_opened")))
    return (bronze.select(
                F.col("_source_row_num").cast("long").alias("_source_row_num"),
                F.col("finding_id"), F.col("audit_id"),
                _text("opened_date").alias("opened_date"),
                _text("closed_date").alias("closed_date"),
                reason.alias("reject_reason"))
            .where(F.col("reject_reason").isNotNull()))


def silver_findings_latest(silver: DataFrame) -> DataFrame:
    """One row per finding id: the version with the greatest updated_date;
    on equal or missing dates the later row of the landed file wins.

    ``silver`` must carry ``_source_row_num`` (see ``keep_row_number``). A
    finding with one version stays where it is read; only ids are moved to
    find the others. Among those the choice is a max over a struct, an
    aggregate that combines map-side, so a finding with very many versions
    never gathers in one task.
    """
    key = F.xxhash64("finding_id")
    repeated = silver.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("key")
    marked = with_key_marks(silver, key, repeated, "__repeated")
    payload = [c for c in SILVER_FINDINGS_COLUMNS if c != "finding_id"]
    best = F.max(F.struct(
        F.col("updated_date").alias("__k1"), F.col("_source_row_num").alias("__k2"),
        *[F.col(c) for c in payload]))
    latest = (marked.where("__repeated").groupBy("finding_id").agg(best.alias("__best"))
              .select("finding_id", *[F.col(f"__best.{c}").alias(c) for c in payload]))
    return marked.where("NOT __repeated").select(*SILVER_FINDINGS_COLUMNS).unionByName(latest)


def _conform_column(table: str, name: str) -> Column:
    if name.endswith("_id"):
        return F.col(name)
    if name.endswith("_date"):
        return try_date(name).alias(name)
    if name == "risk_score":
        return try_score(name).alias(name)
    return trim_text(_text(name)).alias(name)


def silver_conform(bronze: DataFrame, table: str) -> DataFrame:
    """Silver version of a dimension or risk table: ids as landed, other
    text trimmed, ``*_date`` columns as dates, ``risk_score`` as a double
    when it is a plain decimal number. Rows without the table's key drop;
    repeated rows stay; no value is remapped."""
    key = KEYS[table]
    cols = [_conform_column(table, c) for c in RAW_COLUMNS[table]]
    return bronze.where(F.col(key).isNotNull()).select(*cols, *CARRIED_LINEAGE)


def silver_latest(bronze: DataFrame, table: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One silver row per key: the most recently updated one (no date counts
    as oldest), of equals the one landed last. Findings are validated first;
    the others' lineage columns are left out."""
    if table == "findings":
        return silver_findings_latest(silver_findings(bronze, as_of, keep_row_number=True))
    key = KEYS[table]
    others = [c for c in RAW_COLUMNS[table] if c != key]
    rows = bronze.where(F.col(key).isNotNull()).select(
        *[_conform_column(table, c) for c in RAW_COLUMNS[table]], F.col("_source_row_num").alias("__landed"))
    order = [F.col(c) for c in ("updated_date", "__landed") if c in rows.columns]
    return latest_per_key(rows, key, order, others)


def silver_auditable_entities(bronze: DataFrame) -> DataFrame:
    """Silver auditable entities (inactive ones stay)."""
    return silver_conform(bronze, "auditable_entities")


def silver_auditors(bronze: DataFrame) -> DataFrame:
    """Silver auditors."""
    return silver_conform(bronze, "auditors")


def silver_audits(bronze: DataFrame) -> DataFrame:
    """Silver audits."""
    return silver_conform(bronze, "audits")


def silver_audit_risks(bronze: DataFrame) -> DataFrame:
    """Silver audit risk assessments with parsed scores."""
    return silver_conform(bronze, "audit_risks")


def silver_finding_risks(bronze: DataFrame) -> DataFrame:
    """Silver finding risk assessments with parsed scores."""
    return silver_conform(bronze, "finding_risks")


SILVER_BUILDERS = {
    "auditable_entities": silver_auditable_entities,
    "auditors": silver_auditors,
    "audits": silver_audits,
    "audit_risks": silver_audit_risks,
    "finding_risks": silver_finding_risks,
}
