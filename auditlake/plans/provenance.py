"""From reported figures back to the extract rows behind them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from auditlake.plans.silver import silver_findings
from auditlake.schemas import KEYS

LINEAGE = ["_source_file", "_source_row_num", "_batch_id"]


def amber_finding_lineage(bronze: dict[str, DataFrame], as_of: dt.date | str | None = None) -> DataFrame:
    """The bronze rows behind every finding of the amber findings table:
    ``finding_id`` with the source, row number and batch of each row.

    A row counts if it takes part in a combination of finding, audit, entity
    and, where they match, lead auditor and finding risk that makes a row of
    that table. Each source is reached over the distinct keys that lead to it,
    so the combinations themselves are never built. Repeated extract rows
    have row numbers of their own and are all listed.
    """
    rows = {t: df.where(F.col(KEYS[t]).isNotNull()).withColumn("__row", F.struct(*LINEAGE)) for t, df in bronze.items()}
    audits = rows["audits"].join(rows["auditable_entities"].select("entity_id"), "entity_id", "left_semi")
    amber = (silver_findings(bronze["findings"], as_of, keep_row_number=True).where("finding_rag_status = 'Amber'")
             .join(audits.select("audit_id"), "audit_id", "left_semi")
             .select("finding_id", "audit_id", F.struct(F.lit("findings").alias(LINEAGE[0]), *LINEAGE[1:]).alias("__row")))
    used = (amber.select("finding_id", "audit_id").distinct()
            .join(audits.select("audit_id", "entity_id", "lead_auditor_id", "__row"), "audit_id"))

    def reached(table: str, key: str, links: DataFrame) -> DataFrame:
        return links.distinct().join(rows[table].select(F.col(KEYS[table] if table != "finding_risks" else "finding_id").alias(key), "__row"), key)

    parts = [amber, used,
             reached("auditable_entities", "entity_id", used.select("finding_id", "entity_id")),
             reached("auditors", "lead_auditor_id", used.select("finding_id", "lead_auditor_id")),
             reached("finding_risks", "finding_id", amber.select("finding_id"))]
    return reduce(DataFrame.unionByName, [p.select("finding_id", "__row") for p in parts]).distinct().select("finding_id", "__row.*")
