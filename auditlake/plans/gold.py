"""Gold layer: the reporting tables built from silver.

Both gold tables are rewritten so that no step builds the many-to-many
fan-out the reporting SQL describes: every side is first reduced to one
row per join key (with a multiplicity where duplicates matter), and
per-entity results are aggregates that combine map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from auditlake.functions import reporting_date, score_change, trend_direction
from auditlake.operators import band_profile, latest_per_key, weighted_fanout_count

ENTITY_KEY_COLUMNS = ["entity_id", "entity_name", "business_unit", "region", "entity_type"]

GOLD_AMBER_COLUMNS = [
    "finding_id", "finding_title", "finding_status", "finding_rag_status",
    "finding_severity", "opened_date", "due_date", "closed_date", "days_open",
    "is_overdue", "audit_id", "audit_name", "audit_status", "audit_rating",
    "entity_id", "entity_name", "business_unit", "region", "lead_auditor_name",
]

GOLD_RISK_COLUMNS = [
    "entity_id", "entity_name", "business_unit", "region", "entity_type",
    "risk_score_avg_current", "risk_score_avg_3m_ago", "risk_score_change_3m",
    "risk_score_avg_6m_ago", "risk_score_change_6m", "risk_score_avg_12m_ago",
    "risk_score_change_12m", "total_risks", "high_risk_count",
    "amber_findings_count", "open_findings_count", "latest_audit_rating",
    "latest_audit_end_date", "risk_trend_direction", "reporting_date",
]

ASSESSMENT_COLUMNS = ["risk_id", "risk_name", "risk_category", "risk_score", "assessment_date"]


def entity_risk_assessments(audits: DataFrame, findings: DataFrame, audit_risks: DataFrame,
                            finding_risks: DataFrame) -> DataFrame:
    """Every dated risk score attributed to an entity: audit risks through
    their audit, finding risks through their finding and its audit. Rows
    that match nothing drop; repeated rows on either side repeat the score,
    as an inner join does."""
    audit_entity = audits.select("audit_id", "entity_id")
    direct = (audit_risks.select("audit_id", *ASSESSMENT_COLUMNS)
              .join(audit_entity, "audit_id")
              .select("entity_id", *ASSESSMENT_COLUMNS, F.lit("audit").alias("origin")))
    via_finding = (finding_risks.select("finding_id", *ASSESSMENT_COLUMNS)
                   .join(findings.select("finding_id", "audit_id"), "finding_id")
                   .join(audit_entity, "audit_id")
                   .select("entity_id", *ASSESSMENT_COLUMNS, F.lit("finding").alias("origin")))
    return direct.unionByName(via_finding)


def entity_band_averages(assessments: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Average score per entity in the current, 3-, 6- and 12-month bands,
    with the number of assessments; entities with a NULL id drop."""
    prof = band_profile(assessments.where(F.col("entity_id").isNotNull()), "entity_id",
                        reporting_date(as_of))
    return prof.select("entity_id", F.col("avg_current"), F.col("avg_3m"), F.col("avg_6m"),
                       F.col("avg_12m"), "assessments")


def entity_finding_counts(findings: DataFrame, audits: DataFrame) -> DataFrame:
    """Distinct findings, amber findings and open findings per entity over
    all audits of the entity; one row per non-NULL entity id of the audits,
    0 when it has none.

    Findings are joined to the distinct audit-to-entity pairs as the
    streamed side of an inner join (a hot audit is split by adaptive skew
    handling), then counted per (entity, finding) and per entity; entities
    without findings are filled in last.
    """
    bridge = audits.where(F.col("entity_id").isNotNull()).select("audit_id", "entity_id").distinct()
    flags = findings.select(
        "finding_id", "audit_id",
        (F.col("finding_rag_status") == "Amber").cast("int").alias("__amber"),
        (F.col("finding_status") == "Open").cast("int").alias("__open"))
    per_finding = (flags.join(bridge, "audit_id")
                   .groupBy("entity_id", "finding_id")
                   .agg(F.max("__amber").alias("__amber"), F.max("__open").alias("__open")))
    per_entity = per_finding.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("findings"),
        F.sum("__amber").alias("amber_findings"),
        F.sum("__open").alias("open_findings"))
    return (bridge.select("entity_id").distinct().join(per_entity, "entity_id", "left")
            .select("entity_id",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("findings", "amber_findings", "open_findings")]))


def latest_audit_per_entity(audits: DataFrame) -> DataFrame:
    """Each entity's audit with the latest end date (NULL dates last, ties
    to the greatest audit id), whatever its status."""
    order = [F.col("actual_end_date").isNotNull(), F.col("actual_end_date"), F.col("audit_id")]
    return latest_per_key(audits.where(F.col("entity_id").isNotNull()), "entity_id", order,
                          ["audit_id", "actual_end_date", "audit_rating", "audit_status"])


def gold_entity_risk_evolution(entities: DataFrame, audits: DataFrame, findings: DataFrame,
                               audit_risks: DataFrame, finding_risks: DataFrame,
                               as_of: dt.date | str | None = None) -> DataFrame:
    """Risk trend per entity: band averages and their changes, distinct and
    high risks, amber and open findings, the latest audit and the trend.

    One row per distinct (entity_id, entity_name, business_unit, region,
    entity_type). Three per-entity frames, all keyed and partitioned by
    entity_id, are left-joined to the entity rows.
    """
    d = reporting_date(as_of)
    assessments = entity_risk_assessments(audits, findings, audit_risks, finding_risks)
    profile = band_profile(assessments.where(F.col("entity_id").isNotNull()), "entity_id", d)
    counts = entity_finding_counts(findings, audits).select("entity_id", "amber_findings", "open_findings")
    latest = latest_audit_per_entity(audits).select("entity_id", "audit_rating", "actual_end_date")
    rows = entities.select(*ENTITY_KEY_COLUMNS).distinct()
    joined = (rows.join(profile, "entity_id", "left")
              .join(counts, "entity_id", "left")
              .join(latest, "entity_id", "left"))
    change_3m = score_change("avg_current", "avg_3m")
    return joined.select(
        *ENTITY_KEY_COLUMNS,
        F.col("avg_current").alias("risk_score_avg_current"),
        F.col("avg_3m").alias("risk_score_avg_3m_ago"),
        change_3m.alias("risk_score_change_3m"),
        F.col("avg_6m").alias("risk_score_avg_6m_ago"),
        score_change("avg_current", "avg_6m").alias("risk_score_change_6m"),
        F.col("avg_12m").alias("risk_score_avg_12m_ago"),
        score_change("avg_current", "avg_12m").alias("risk_score_change_12m"),
        "total_risks", "high_risk_count",
        F.coalesce("amber_findings", F.lit(0)).cast("long").alias("amber_findings_count"),
        F.coalesce("open_findings", F.lit(0)).cast("long").alias("open_findings_count"),
        F.col("audit_rating").alias("latest_audit_rating"),
        F.col("actual_end_date").alias("latest_audit_end_date"),
        trend_direction(change_3m).alias("risk_trend_direction"),
        d.alias("reporting_date"),
    )


def gold_amber_findings(findings: DataFrame, audits: DataFrame, entities: DataFrame,
                        auditors: DataFrame, finding_risks: DataFrame) -> DataFrame:
    """Amber findings (closed ones too) with their audit, entity and lead
    auditor, and the number of risk links on each.

    One row per distinct combination of the 19 descriptive columns.
    ``linked_risk_count`` counts, over every combination of matching
    finding, audit, entity, auditor and finding-risk rows, those that
    include a risk link; a finding loaded twice therefore counts twice.
    Each side is pre-counted on its join key and the multiplicities are
    multiplied, which gives the same numbers as the fan-out.
    """
    amber = (findings.where(F.col("finding_rag_status") == "Amber")
             .select("finding_id", "finding_title", "finding_status", "finding_rag_status",
                     "finding_severity", "opened_date", "due_date", "closed_date", "days_open",
                     "is_overdue", "audit_id"))
    audit_side = (audits.groupBy("audit_id", "audit_name", "audit_status", "audit_rating",
                                 "entity_id", "lead_auditor_id")
                  .agg(F.count(F.lit(1)).alias("__wa")))
    entity_side = (entities.groupBy("entity_id", "entity_name", "business_unit", "region")
                   .agg(F.count(F.lit(1)).alias("__we")))
    auditor_side = (auditors.groupBy(F.col("auditor_id").alias("lead_auditor_id"),
                                     F.col("auditor_name").alias("lead_auditor_name"))
                    .agg(F.count(F.lit(1)).alias("__wu")))
    links = (finding_risks.groupBy("finding_id")
             .agg(F.count(F.col("finding_risk_id")).alias("__links")))
    joined = (amber.join(audit_side, "audit_id")
              .join(entity_side, "entity_id")
              .join(auditor_side, "lead_auditor_id", "left")
              .join(links, "finding_id", "left"))
    weight = (F.col("__wa") * F.col("__we") * F.coalesce(F.col("__wu"), F.lit(1))
              * F.coalesce(F.col("__links"), F.lit(0)))
    return (weighted_fanout_count(joined, GOLD_AMBER_COLUMNS, weight, "linked_risk_count")
            .select(*GOLD_AMBER_COLUMNS, "linked_risk_count"))
