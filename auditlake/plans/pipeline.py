"""End-to-end runs: bronze to silver to gold, each stage reading what the
previous one wrote."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from auditlake.plans.bronze import bronze_ingest
from auditlake.plans.gold import gold_amber_findings, gold_entity_risk_evolution
from auditlake.plans.silver import (
    SILVER_BUILDERS, finding_rejects, silver_findings, silver_findings_latest,
)
from auditlake.schemas import SOURCES
from auditlake.sources import Lake, materialize_table, run_concurrently


def build_silver(bronze: dict[str, DataFrame], lake: Lake,
                 as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    """Write the silver table of every given bronze table, as concurrent jobs,
    and return them read back."""
    frames = {t: silver_findings(rows, as_of) if t == "findings" else SILVER_BUILDERS[t](rows) for t, rows in bronze.items()}
    return run_concurrently({
        t: (lambda t=t: materialize_table(frames[t], lake.table("silver", t), lake.silver(t))) for t in frames})


def build_findings_latest(bronze_findings: DataFrame, lake: Lake,
                          as_of: dt.date | str | None = None) -> DataFrame:
    """Write the one-row-per-finding table and return it read back."""
    latest = silver_findings_latest(silver_findings(bronze_findings, as_of, keep_row_number=True))
    return materialize_table(latest, lake.table("silver", "findings_latest"), lake.silver("findings_latest"))


def build_finding_rejects(bronze_findings: DataFrame, lake: Lake) -> DataFrame:
    """Write the quarantine of findings that silver drops and return it read back."""
    return materialize_table(finding_rejects(bronze_findings), lake.table("silver", "finding_rejects"),
                             lake.silver("finding_rejects"))


def build_gold(silver: dict[str, DataFrame], lake: Lake,
               as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    """Write both gold tables, as concurrent jobs, and return them read back."""
    amber = gold_amber_findings(silver["findings"], silver["audits"], silver["auditable_entities"],
                                silver["auditors"], silver["finding_risks"])
    risk = gold_entity_risk_evolution(silver["auditable_entities"], silver["audits"],
                                      silver["findings"], silver["audit_risks"],
                                      silver["finding_risks"], as_of)
    return run_concurrently({
        "amber_findings": lambda: materialize_table(amber, lake.table("gold", "amber_findings"),
                                                    lake.gold("amber_findings")),
        "entity_risk_evolution": lambda: materialize_table(risk, lake.table("gold", "entity_risk_evolution"),
                                                           lake.gold("entity_risk_evolution")),
    })


def read_bronze(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """The six bronze tables."""
    return {s: spark.read.parquet(lake.bronze(s)) for s in SOURCES}


def full_refresh(spark: SparkSession, raw_dir: str, lake: Lake, batch_id: str | None = None,
                 load_ts: str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    """Land the extracts, rebuild silver with its quarantine and gold, and return the entity
    risk evolution table. One reporting date serves the whole run."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    bronze_ingest(spark, raw_dir, lake, batch_id, load_ts)
    bronze = read_bronze(spark, lake)
    silver = build_silver(bronze, lake, as_of)
    build_finding_rejects(bronze["findings"], lake)
    return build_gold(silver, lake, as_of)["entity_risk_evolution"]


def published_tables(lake: Lake) -> dict[str, str]:
    """Catalog name of every silver and gold table that ``full_refresh``
    publishes, by layer and table."""
    tables = [("silver", s) for s in SOURCES] + [("gold", "amber_findings"), ("gold", "entity_risk_evolution")]
    return {f"{layer}_{name}": lake.table(layer, name) for layer, name in tables}


def published_table_sizes(reader: SparkSession, lakes: dict[str, Lake]) -> DataFrame:
    """Rows and columns of the published tables of each named lake, as
    ``reader`` finds them by name alone."""
    sizes = [reader.table(name).agg(F.count(F.lit(1)).alias("table_rows")).select(
                 F.lit(label).alias("lake"), F.lit(table).alias("table_name"), "table_rows",
                 F.lit(len(reader.table(name).columns)).cast("long").alias("table_columns"))
             for label, lake in lakes.items() for table, name in published_tables(lake).items()]
    return reduce(DataFrame.unionByName, sizes)
