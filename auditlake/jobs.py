"""Jobs over a folder of raw extract tables kept as ``<base_dir>/<table>.parquet``.

Each job is a function of (spark, base_dir) that returns a DataFrame; the
work is done by the plans it calls.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from auditlake.plans import changes, pseudonyms, quality, restatement
from auditlake.sources import parquet_sink, raw_table, scratch_root

# Words looked up by the default text search.
DEFAULT_TERMS = ["segregation", "duties"]

# Session setting with the secret text that pseudonyms are made with.
PSEUDONYM_SECRET = "spark.auditlake.pseudonym.secret"


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_table(spark, base_dir, "finding_updates")


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder under the session's checkpoint folder
    and return it read back."""
    path = f"{scratch_root(df.sparkSession)}/{name}"
    parquet_sink(df, path)
    return df.sparkSession.read.parquet(path)


def orphan_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """References that are missing or point to nothing, per relationship."""
    return quality.orphan_key_report(quality.read_raw(spark, base_dir))


def duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated keys, exact repeated rows and missing keys per table."""
    return quality.duplicate_key_report(quality.read_raw(spark, base_dir))


def entity_skew_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of findings, audits, risk links and changes held by the
    busiest audits, entities and findings."""
    return quality.entity_skew_profile(quality.read_raw(spark, base_dir, [t for _, t, _ in quality.SKEW_RELATIONS]))


def column_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, blank and distinct values of every column of the extracts
    and the change feed."""
    return quality.column_null_profile(quality.read_raw(spark, base_dir, quality.PROFILED_TABLES))


def category_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw category spellings of findings with their normalised values."""
    return quality.category_value_profile(raw_table(spark, base_dir, "findings"))


def date_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and unreadable dates and the valid range per date column."""
    tables = quality.read_raw(spark, base_dir, ["auditable_entities", "audits", "findings",
                                                "audit_risks", "finding_risks"])
    return quality.date_quality_profile(tables)


def finding_text_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings mentioning every default search word."""
    return quality.finding_text_search(raw_table(spark, base_dir, "findings"), DEFAULT_TERMS)


def finding_changes_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change feed with every change once, written and read back."""
    return _written(changes.finding_changes_dedup(_feed(spark, base_dir)), "finding_changes")


def finding_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status validity intervals of every finding, written and read back."""
    return _written(changes.finding_status_history(_feed(spark, base_dir)), "finding_status_history")


def late_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes that arrived behind a one-day event-time watermark."""
    return changes.late_change_report(_feed(spark, base_dir))


def status_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each status-to-status move."""
    return changes.status_transition_counts(_feed(spark, base_dir))


def reopened_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings that were closed and later reopened."""
    return changes.reopened_findings(_feed(spark, base_dir))


def finding_time_to_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours from creation to first closing for findings inserted by the feed."""
    return changes.finding_time_to_close(_feed(spark, base_dir))


def due_date_extensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings whose due date the change feed moved later, with the days added."""
    return changes.due_date_extensions(_feed(spark, base_dir))


def restated_month_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-end finding figures as reported at the time and as known now."""
    return restatement.restated_month_ends(_feed(spark, base_dir))


def pseudonymised_lake(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """Copies of the seven tables with pseudonyms for people's names, and the
    list of people, which is returned.

    Without ``secret`` the session's setting ``PSEUDONYM_SECRET`` is used. Where
    that is unset too, a random one is set for the rest of the session, so that
    later sessions give other pseudonyms."""
    secret = secret or spark.conf.get(PSEUDONYM_SECRET, None)
    if not secret:
        secret = secrets.token_hex(32)
        spark.conf.set(PSEUDONYM_SECRET, secret)
    tables = quality.read_raw(spark, base_dir, quality.PROFILED_TABLES)
    return pseudonyms.pseudonymised_lake(tables, f"{scratch_root(spark)}/copies", f"{scratch_root(spark)}/people", secret)
