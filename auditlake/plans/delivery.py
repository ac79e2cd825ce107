"""Daily upkeep of a lake: take in new and changed rows, and bring up to date
only what they touch."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from auditlake.plans.gold import gold_entity_risk_evolution
from auditlake.plans.silver import silver_latest
from auditlake.schemas import KEYS, SOURCES
from auditlake.sources import KeyedTable, Lake, run_concurrently

# Columns that say when a row was landed, not what it says.
LANDING_COLUMNS = ["_batch_id", "_load_timestamp"]

# Values of the gold table whose change is reported, with their short names.
REPORTED = {"avg": "risk_score_avg_current", "high": "high_risk_count", "open": "open_findings_count"}

SAME_AVERAGE = 1e-9


def current_table(lake: Lake, table: str) -> KeyedTable:
    """The latest silver row of every key of a source."""
    return KeyedTable(lake.silver(f"{table}_current"), KEYS[table])


def risk_table(lake: Lake) -> KeyedTable:
    """Entity risk evolution over the latest silver rows."""
    return KeyedTable(lake.gold("entity_risk_current"), "entity_id")


def _latest(bronze: DataFrame, table: str, as_of: dt.date | str) -> DataFrame:
    return silver_latest(bronze, table, as_of).drop(*LANDING_COLUMNS)


def first_load(bronze: dict[str, DataFrame], lake: Lake, as_of: dt.date | str, buckets: int | None = None) -> None:
    """Start a lake that takes deliveries: the latest row per key of the six
    sources, and the risk evolution of all entities."""
    spark = bronze[SOURCES[0]].sparkSession
    run_concurrently({t: (lambda t=t: current_table(lake, t).create(_latest(bronze[t], t, as_of), buckets)) for t in SOURCES})
    risk_table(lake).create(_risk_rows(spark, lake, as_of, None), buckets)


def take_in(delivery: dict[str, DataFrame], lake: Lake, as_of: dt.date | str) -> DataFrame:
    """Take in one delivery: bronze rows of some or all sources.

    A delivered row replaces that of its key unless that was updated later; on
    equal dates it does, as the newer word. The risk evolution is recomputed
    for the entities that a changed row belongs to, before or after the change;
    for all entities when the reporting date is another than last time.
    Returns ``risk_changes`` between the tables before and after. Taking in a
    delivery again changes nothing.
    """
    spark = next(iter(delivery.values())).sparkSession
    changed = run_concurrently({
        t: (lambda t=t: current_table(lake, t).merge(_latest(delivery[t], t, as_of), None if t == "auditors" else _not_older))
        for t in delivery})
    risks = risk_table(lake)
    version = risks.version(spark)
    anchor = dt.date.fromisoformat(str(as_of))
    moved = not risks.read(spark, version).where(F.col("reporting_date") != F.lit(anchor)).isEmpty()
    risks.merge(_risk_rows(spark, lake, as_of, None if moved else touched_entities(spark, lake, changed)))
    return risk_changes(risks.read(spark, version), risks.read(spark))


def _not_older(old: Column, new: Column) -> Column:
    return F.coalesce(new["updated_date"] >= old["updated_date"], old["updated_date"].isNull())


def touched_entities(spark: SparkSession, lake: Lake, changed: dict[str, DataFrame]) -> DataFrame:
    """Entities whose risk evolution may differ after the given changes of
    silver rows: (entity_id), each once.

    Findings and scores lead to their entities through audits as they are now.
    Where an audit or finding has moved, its change holds both ends.
    """
    def ends(table: str, column: str) -> DataFrame:
        if table not in changed:
            return spark.createDataFrame([], f"{column} string")
        return changed[table].select(F.explode(F.array(f"old.{column}", f"new.{column}")).alias(column)).where(f"{column} IS NOT NULL")

    findings, audits = (current_table(lake, t).read(spark) for t in ("findings", "audits"))
    scored = findings.join(ends("finding_risks", "finding_id").distinct(), "finding_id", "left_semi").select("audit_id")
    audit_ids = reduce(DataFrame.unionByName, [ends("findings", "audit_id"), ends("audit_risks", "audit_id"), scored]).distinct()
    through_audits = audits.join(audit_ids, "audit_id", "left_semi").select("entity_id")
    return reduce(DataFrame.unionByName, [ends("auditable_entities", "entity_id"), ends("audits", "entity_id"), through_audits]).distinct()


def _risk_rows(spark: SparkSession, lake: Lake, as_of: dt.date | str, entities: DataFrame | None) -> DataFrame:
    """Risk evolution of the given entities, or of all: their audits and those
    audits' findings are picked first, so the joins carry only these."""
    rows = {t: current_table(lake, t).read(spark) for t in SOURCES}
    if entities is not None:
        for table, kept, key in (("auditable_entities", entities, "entity_id"), ("audits", entities, "entity_id"),
                                 ("findings", None, "audit_id")):
            rows[table] = rows[table].join((rows["audits"] if kept is None else kept).select(key), key, "left_semi")
    return gold_entity_risk_evolution(rows["auditable_entities"], rows["audits"], rows["findings"], rows["audit_risks"],
                                      rows["finding_risks"], as_of)


def risk_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each entity of ``after`` with its average score, high risks and open
    findings before and after, and whether it is 'new', 'changed' or the
    'same'. Averages that differ by rounding alone are the same."""
    def named(table: DataFrame, when: str) -> DataFrame:
        return table.select("entity_id", *[F.col(c).alias(f"{short}_{when}") for short, c in REPORTED.items()], F.lit(True).alias(f"__{when}"))

    both = named(after, "after").join(named(before, "before"), "entity_id", "left")
    same_average = F.coalesce(F.abs(F.col("avg_before") - F.col("avg_after")) <= SAME_AVERAGE,
                              F.col("avg_before").isNull() & F.col("avg_after").isNull())
    same = same_average & F.col("high_before").eqNullSafe(F.col("high_after")) & F.col("open_before").eqNullSafe(F.col("open_after"))
    change = F.when(F.col("__before").isNull(), "new").when(same, "same").otherwise("changed")
    return both.select("entity_id", change.alias("change"), *[f"{short}_{when}" for short in REPORTED for when in ("before", "after")])
