"""Versioned entity history and merging of a new audits extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from auditlake.operators import latest_per_key
from auditlake.operators.sequence import with_neighbours
from auditlake.schemas import RAW_COLUMNS
from auditlake.sources import KeyedTable

MERGED_AUDIT_COLUMNS = ["audit_id", "entity_id", "audit_status", "audit_rating", "actual_end_date",
                        "lead_auditor_id", "updated_date"]


def entity_history_scd2(entities: DataFrame) -> DataFrame:
    """Each distinct version of every entity with its validity dates.

    Rows equal in every data column count once. Versions are ordered by
    updated_date (NULL first), ties by the other columns; a version is
    valid from its updated_date until the next version's. Versions are
    numbered and linked to the next one per (entity, day of updated_date)
    piece, so an entity with very many versions spreads over many tasks.
    """
    data_cols = RAW_COLUMNS["auditable_entities"]
    versions = entities.select(*data_cols).distinct().withColumn("__one", F.lit(1))
    others = [c for c in data_cols if c not in ("entity_id", "updated_date")]
    # Day number of updated_date; NULL dates sort first, so they take the
    # smallest piece.
    piece = F.coalesce(F.unix_date("updated_date"), F.lit(-(2 ** 31)))
    linked = with_neighbours(versions, "entity_id", ["updated_date", *others], piece,
                             nxt={"valid_to": "updated_date", "__next": "__one"}, position="version")
    return linked.select(
        "entity_id", "version", "entity_name", "business_unit", "region", "status",
        F.col("updated_date").alias("valid_from"), "valid_to",
        F.col("__next").isNull().alias("is_current"))


def latest_audits(audits: DataFrame) -> DataFrame:
    """The most recently updated row of every audit; of different rows with
    one date, the greatest by the other columns."""
    others = MERGED_AUDIT_COLUMNS[1:]
    return latest_per_key(audits, "audit_id", [F.col("updated_date"), *[F.col(c) for c in others[:-1]]], others)


def merge_audits(table: KeyedTable, extract: DataFrame) -> DataFrame:
    """Merge a new audits extract into the audits table in place: per audit
    the row with the greatest updated_date wins (none is the lowest), the
    extract on equal dates. Merging the same extract again changes nothing.
    Returns what changed, as ``KeyedTable.merge`` does."""
    def not_older(old: Column, new: Column) -> Column:
        return F.coalesce(new["updated_date"] >= old["updated_date"], old["updated_date"].isNull())

    return table.merge(latest_audits(extract), not_older)
