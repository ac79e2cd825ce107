"""Sampling and approximate summaries for very large histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from auditlake.operators.sampling import stratified_sample


def stratified_finding_sample(latest: DataFrame, fraction: float = 0.05, seed: int = 7) -> DataFrame:
    """A random ``fraction`` of the open and in-progress findings of each
    severity, at least one per severity."""
    active = latest.where(F.col("finding_status").isin("Open", "In Progress")).select(
        "finding_id", "finding_severity")
    return stratified_sample(active, "finding_severity", "finding_id", fraction, seed).select(
        "finding_id", "finding_severity", F.col("stratum_size").cast("long"))


def approx_distinct_risks_per_entity(assessments: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of the distinct risks of each entity."""
    known = assessments.where(F.col("entity_id").isNotNull() & F.col("risk_id").isNotNull())
    return known.groupBy("entity_id").agg(
        F.approx_count_distinct("risk_id", rsd).cast("long").alias("approx_risks"))


def approx_days_open_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of days open per severity over the
    unclosed findings, from mergeable quantile summaries."""
    open_ = latest.where(F.col("finding_status") != "Closed")
    q = F.percentile_approx("days_open", [0.5, 0.9, 0.99], accuracy)
    return (open_.groupBy("finding_severity")
            .agg(F.count(F.lit(1)).cast("long").alias("findings"), q.alias("__q"))
            .select("finding_severity", "findings",
                    *[F.col("__q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


def approx_top_owners(latest: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` owners holding the most open findings. Counts per owner
    combine map-side and the top n are kept per partition before the final
    merge, so the result is exact at the cost of one small shuffle."""
    open_ = latest.where((F.col("finding_status") == "Open") & F.col("owner").isNotNull())
    counts = open_.groupBy("owner").agg(F.count(F.lit(1)).cast("long").alias("est_findings"))
    return counts.orderBy(F.desc("est_findings"), F.asc("owner")).limit(n)
