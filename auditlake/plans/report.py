"""Dashboard queries over the entity risk evolution table: filter options,
totals for a selection, the ranking behind the chart, subtotals and the
unit-by-region heat map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from auditlake.operators import global_position, kpi_totals

ENTITY_COLUMNS = ["entity_id", "entity_name", "business_unit", "region", "entity_type"]

# The dashboard's preset selections: (business units, regions); an empty
# list means no filter on that column.
DEFAULT_SELECTIONS: dict[str, tuple[list[str], list[str]]] = {
    "all": ([], []),
    "risk_apac": (["Risk"], ["APAC"]),
    "ops_emea": (["Operations"], ["EMEA"]),
}


def facet_condition(business_units: Sequence[str] = (), regions: Sequence[str] = ()) -> Column:
    """Case-sensitive IN filters on business unit and region, combined with
    AND; an empty selection does not filter and NULL never matches."""
    cond = F.lit(True)
    if business_units:
        cond = cond & F.coalesce(F.col("business_unit").isin(list(business_units)), F.lit(False))
    if regions:
        cond = cond & F.coalesce(F.col("region").isin(list(regions)), F.lit(False))
    return cond


def facet_filter(gold: DataFrame, business_units: Sequence[str] = (),
                 regions: Sequence[str] = ()) -> DataFrame:
    """The gold rows of a dashboard selection."""
    return gold.where(facet_condition(business_units, regions))


def risk_report_facets(gold: DataFrame) -> DataFrame:
    """Distinct business units and regions with their entity counts, taken
    before any filtering; NULL is a value of its own."""
    stacked = gold.select(F.explode(F.array(
        F.struct(F.lit("business_unit").alias("facet"), F.col("business_unit").alias("value")),
        F.struct(F.lit("region").alias("facet"), F.col("region").alias("value")),
    )).alias("__f")).select("__f.*")
    return stacked.groupBy("facet", "value").agg(F.count(F.lit(1)).cast("long").alias("entities"))


def risk_report_kpis(gold: DataFrame,
                     selections: dict[str, tuple[Sequence[str], Sequence[str]]] | None = None) -> DataFrame:
    """Entities monitored, high risks and open findings for each selection,
    computed for all selections in one pass; totals are 0 when nothing
    matches."""
    selections = DEFAULT_SELECTIONS if selections is None else selections
    cases = {case: facet_condition(units, regions) for case, (units, regions) in selections.items()}
    return kpi_totals(gold, cases, "entities",
                      {"high_risks": "high_risk_count", "open_findings": "open_findings_count"})


def kpi_summary(df: DataFrame) -> DataFrame:
    """Totals of an already filtered selection."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("entities"),
        F.coalesce(F.sum("high_risk_count"), F.lit(0)).cast("long").alias("high_risks"),
        F.coalesce(F.sum("open_findings_count"), F.lit(0)).cast("long").alias("open_findings"))


def in_chart_order(gold: DataFrame, position: str) -> DataFrame:
    """Number entities 1..N by 3-month change, most improved first, NULLs
    last, ties by the entity columns."""
    order = [F.asc_nulls_last("risk_score_change_3m")] + [F.asc_nulls_last(c) for c in ENTITY_COLUMNS]
    return global_position(gold, order, position)


def risk_report_ranking(gold: DataFrame) -> DataFrame:
    """Entities with their ``position`` in the chart."""
    picked = gold.select(*ENTITY_COLUMNS, "risk_score_change_3m", "risk_trend_direction")
    return in_chart_order(picked, "position").select("position", *picked.columns)


def entity_risk_rollup(gold: DataFrame) -> DataFrame:
    """Entities, high risks and open findings per region and business unit,
    per region, and overall, in one ROLLUP; ``level`` tells subtotal NULLs
    from NULL data values."""
    agg = gold.rollup("region", "business_unit").agg(
        F.grouping_id().alias("__gid"),
        F.count(F.lit(1)).cast("long").alias("entities"),
        F.coalesce(F.sum("high_risk_count"), F.lit(0)).cast("long").alias("high_risks"),
        F.coalesce(F.sum("open_findings_count"), F.lit(0)).cast("long").alias("open_findings"))
    level = (F.when(F.col("__gid") == 0, F.lit("region_unit"))
             .when(F.col("__gid") == 1, F.lit("region"))
             .otherwise(F.lit("all")))
    return agg.select(level.alias("level"), "region", "business_unit", "entities", "high_risks",
                      "open_findings")


def risk_heatmap_unit_region(gold: DataFrame) -> DataFrame:
    """Per business unit and region: entities, entities with a current
    score and their mean score, deteriorating entities and high risks."""
    return gold.groupBy("business_unit", "region").agg(
        F.count(F.lit(1)).cast("long").alias("entities"),
        F.count("risk_score_avg_current").cast("long").alias("scored_entities"),
        F.avg("risk_score_avg_current").alias("avg_current_score"),
        F.count(F.when(F.col("risk_trend_direction") == "Deteriorating", F.lit(1))).cast("long")
        .alias("deteriorating"),
        F.coalesce(F.sum("high_risk_count"), F.lit(0)).cast("long").alias("high_risks"))


def risk_report(gold: DataFrame, business_units: Sequence[str] = (),
                regions: Sequence[str] = ()) -> dict[str, DataFrame]:
    """All data behind the dashboard page for one selection: the filter
    options, the totals, the chart's rows with their ``chart_position`` and
    the filtered detail rows with the same."""
    detail = in_chart_order(facet_filter(gold, business_units, regions), "chart_position")
    return {
        "facets": risk_report_facets(gold),
        "kpis": kpi_summary(detail),
        "ranking": detail.select("chart_position", *ENTITY_COLUMNS, "risk_score_change_3m", "risk_trend_direction"),
        "detail": detail,
    }
