"""Follow-up and trend reports over the silver tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from auditlake.functions import band_condition, reporting_date, score_change, trend_direction
from auditlake.functions.text import upper_code
from auditlake.operators import latest_per_key, top_n_per_key


def _entity_bridge(audits: DataFrame) -> DataFrame:
    return audits.where(F.col("entity_id").isNotNull()).select("audit_id", "entity_id").distinct()


def overdue_findings_by_entity(latest: DataFrame, audits: DataFrame,
                               as_of: dt.date | str | None = None) -> DataFrame:
    """Per entity with overdue findings: how many, how many critical, the
    oldest missed due date and how many days ago it was."""
    d = reporting_date(as_of)
    overdue = latest.where(F.col("is_overdue")).select("finding_id", "audit_id", "finding_severity",
                                                       "due_date")
    per_finding = (overdue.join(_entity_bridge(audits), "audit_id")
                   .groupBy("entity_id", "finding_id")
                   .agg(F.max((F.col("finding_severity") == "Critical").cast("int")).alias("__crit"),
                        F.min("due_date").alias("__due")))
    return (per_finding.groupBy("entity_id").agg(
                F.count(F.lit(1)).cast("long").alias("overdue_findings"),
                F.sum("__crit").cast("long").alias("critical_overdue"),
                F.min("__due").alias("oldest_due_date"))
            .withColumn("max_days_overdue", F.datediff(d, F.col("oldest_due_date")).cast("long")))


def owner_finding_followup(latest: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per finding owner with unclosed findings: how many, how many open and
    in progress, how many overdue and how many of them are critical or high,
    the oldest missed due date and how many days ago it was. One grouped
    aggregate over the latest findings, combined map-side, so an owner with
    a large share of the findings does not land in one task."""
    d = reporting_date(as_of)
    status, overdue = F.col("finding_status"), F.col("is_overdue")
    unclosed = latest.where(F.col("owner").isNotNull() & (status != "Closed"))
    return (unclosed.groupBy("owner").agg(
                F.count(F.lit(1)).cast("long").alias("unclosed_findings"),
                F.count(F.when(status == "Open", F.lit(1))).cast("long").alias("open_findings"),
                F.count(F.when(status == "In Progress", F.lit(1))).cast("long").alias("in_progress"),
                F.count(F.when(overdue, F.lit(1))).cast("long").alias("overdue_findings"),
                F.count(F.when(overdue & F.col("finding_severity").isin("Critical", "High"), F.lit(1)))
                .cast("long").alias("overdue_critical_or_high"),
                F.min(F.when(overdue, F.col("due_date"))).alias("oldest_missed_due_date"))
            .withColumn("max_days_overdue", F.datediff(d, F.col("oldest_missed_due_date")).cast("long")))


def finding_backlog_trend(latest: DataFrame, audits: DataFrame, entities: DataFrame,
                          as_of: dt.date | str | None = None) -> DataFrame:
    """Per business unit and month up to that of the reporting date: findings
    opened and closed, and those still open at the month's end.

    ``audits`` and ``entities`` have one row per id. Findings without a known
    unit count under NULL, and months without events are listed. Findings are
    counted per audit and month before any join, so a busy audit is one row.
    """
    events = latest.select("audit_id", F.explode(F.array(
        F.struct(F.trunc("opened_date", "month").alias("month"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.trunc("closed_date", "month").alias("month"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))))
        .alias("event")).select("audit_id", "event.*").where(F.col("month").isNotNull())
    per_audit = events.groupBy("audit_id", "month").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    units = (audits.select("audit_id", "entity_id").join(entities.select("entity_id", "business_unit"), "entity_id")
             .select("audit_id", F.upper("business_unit").alias("business_unit")))
    counted = (per_audit.join(units, "audit_id", "left").groupBy("business_unit", "month")
               .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    first = latest.agg(F.trunc(F.min("opened_date"), "month")).first()[0]
    last = F.trunc(reporting_date(as_of), "month")
    if first is None:
        months = F.array().cast("array<date>")
    else:
        months = F.when(F.lit(first) <= last, F.sequence(F.lit(first), last, F.expr("INTERVAL 1 MONTH")))
    empty = counted.select("business_unit").distinct().select(
        "business_unit", F.explode(months).alias("month"), F.lit(0).alias("opened"), F.lit(0).alias("closed"))
    so_far = Window.partitionBy("business_unit").orderBy("month")
    return (counted.unionByName(empty).where(F.col("month") <= last).groupBy("business_unit", "month")
            .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
            .withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(so_far)))


def audit_coverage(entities: DataFrame, audits: DataFrame, evolution: DataFrame,
                   as_of: dt.date | str | None = None) -> DataFrame:
    """Per entity, audited or not: completed audits, when the last one ended
    and how long ago, when the next planned one starts, and how risky the
    entity is now. ``audits`` has one row per id; ``evolution`` is the gold
    table of entity risk evolution."""
    d = reporting_date(as_of)
    completed, planned = (F.upper("audit_status") == s for s in ("COMPLETED", "PLANNED"))
    end, start = F.col("actual_end_date"), F.col("planned_start_date")
    done = audits.groupBy("entity_id").agg(
        F.count_if(completed).alias("completed_audits"), F.max(F.when(completed & (end <= d), end)).alias("last_audit_end"),
        F.min(F.when(planned & (start > d), start)).alias("next_planned_start"))
    risk = evolution.groupBy("entity_id").agg(F.max("risk_score_avg_current").alias("risk_score_avg_current"),
                                              F.max("high_risk_count").alias("high_risk_count"))
    return (entities.select("entity_id").distinct().join(done, "entity_id", "left").join(risk, "entity_id", "left")
            .select("entity_id", F.coalesce("completed_audits", F.lit(0)).cast("long").alias("completed_audits"),
                    "last_audit_end", F.datediff(d, "last_audit_end").cast("long").alias("days_since_audit"),
                    "next_planned_start", "risk_score_avg_current", "high_risk_count"))


def audit_cycle_times(audits: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per audit type and year of completion: completed audits, average and
    longest days from actual start to actual end, and audits that started
    later than planned.

    Each audit counts once, as its most recently updated row (remaining ties
    go to the greatest status, then dates). An audit counts when its status
    reads Completed in any case, both actual dates are present, the end is
    not before the start and not after the reporting date.
    """
    d = reporting_date(as_of)
    cols = ["audit_type", "audit_status", "planned_start_date", "actual_start_date", "actual_end_date"]
    order = [F.col("updated_date")] + [F.col(c) for c in cols[1:]] + [F.col("audit_type")]
    one = latest_per_key(audits.where(F.col("audit_id").isNotNull()), "audit_id", order, cols)
    start, end = F.col("actual_start_date"), F.col("actual_end_date")
    done = one.where((F.upper(F.col("audit_status")) == "COMPLETED") & start.isNotNull() & end.isNotNull()
                     & (end >= start) & (end <= d))
    days = F.datediff(end, start)
    return (done.groupBy("audit_type", F.year(end).alias("end_year")).agg(
                F.count(F.lit(1)).cast("long").alias("completed_audits"),
                F.avg(days).alias("avg_cycle_days"),
                F.max(days).cast("long").alias("max_cycle_days"),
                F.count(F.when(start > F.col("planned_start_date"), F.lit(1))).cast("long").alias("late_starts")))


AGE_BUCKETS = [("future", None, -1), ("0-30", 0, 30), ("31-90", 31, 90), ("91-180", 91, 180),
               ("181-365", 181, 365), ("over_365", 366, None)]


def age_bucket(days: str = "days_open"):
    """Name of the age bucket of a day count."""
    c = F.col(days)
    expr = None
    for name, lo, hi in AGE_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= lo)
        if hi is not None:
            cond = cond & (c <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def finding_aging_buckets(latest: DataFrame) -> DataFrame:
    """Unclosed findings by severity and age bucket, with mean age."""
    open_ = latest.where(F.col("finding_status") != "Closed")
    return (open_.withColumn("age_bucket", age_bucket())
            .groupBy("finding_severity", "age_bucket")
            .agg(F.count(F.lit(1)).cast("long").alias("findings"),
                 F.avg("days_open").alias("avg_days_open")))


def audit_finding_summary(latest: DataFrame, audits: DataFrame) -> DataFrame:
    """Per audit: findings by RAG status, open and overdue counts; audits
    without findings show zeros. ``latest`` holds one row per finding, so
    plain conditional counts are distinct counts."""
    rag = F.col("finding_rag_status")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    per_audit = latest.groupBy("audit_id").agg(
        F.count(F.lit(1)).alias("findings"),
        n(rag == "Green").alias("green"), n(rag == "Amber").alias("amber"),
        n(rag == "Red").alias("red"), n(rag == "Unknown").alias("unknown_rag"),
        n(F.col("finding_status") == "Open").alias("open"),
        n(F.col("is_overdue")).alias("overdue"))
    cols = ["findings", "green", "amber", "red", "unknown_rag", "open", "overdue"]
    return (audits.select("audit_id").distinct().join(per_audit, "audit_id", "left")
            .select("audit_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]))


def auditor_workload(latest: DataFrame, audits: DataFrame, auditors: DataFrame) -> DataFrame:
    """Per lead auditor: audits led and the open and overdue findings on them."""
    led = audits.where(F.col("lead_auditor_id").isNotNull()).select("lead_auditor_id", "audit_id").distinct()
    audits_led = led.groupBy("lead_auditor_id").agg(F.count(F.lit(1)).cast("long").alias("audits_led"))
    flags = latest.select("finding_id", "audit_id",
                          (F.col("finding_status") == "Open").cast("int").alias("__open"),
                          F.col("is_overdue").cast("int").alias("__overdue"))
    per_finding = (flags.join(led, "audit_id").groupBy("lead_auditor_id", "finding_id")
                   .agg(F.max("__open").alias("__open"), F.max("__overdue").alias("__overdue")))
    per_lead = per_finding.groupBy("lead_auditor_id").agg(
        F.sum("__open").alias("open_findings"), F.sum("__overdue").alias("overdue_findings"))
    names = (auditors.groupBy(F.col("auditor_id").alias("lead_auditor_id"))
             .agg(F.max("auditor_name").alias("auditor_name")))
    return (audits_led.join(names, "lead_auditor_id", "left").join(per_lead, "lead_auditor_id", "left")
            .select("lead_auditor_id", "auditor_name", "audits_led",
                    F.coalesce("open_findings", F.lit(0)).cast("long").alias("open_findings"),
                    F.coalesce("overdue_findings", F.lit(0)).cast("long").alias("overdue_findings")))


def _scores(audit_risks: DataFrame, finding_risks: DataFrame, id_name: str = "assessment_id") -> DataFrame:
    cols = ["risk_id", "risk_category", "risk_score", "assessment_date"]
    return (audit_risks.select(F.col("audit_risk_id").alias(id_name), *cols)
            .unionByName(finding_risks.select(F.col("finding_risk_id").alias(id_name), *cols)))


def risk_category_monthly_scores(audit_risks: DataFrame, finding_risks: DataFrame) -> DataFrame:
    """Monthly assessment counts and scores per upper-cased risk category,
    over audit and finding assessments together."""
    s = _scores(audit_risks, finding_risks).where(F.col("assessment_date").isNotNull())
    return (s.groupBy(upper_code("risk_category").alias("risk_category"),
                      F.trunc("assessment_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("long").alias("assessments"),
                 F.count("risk_score").cast("long").alias("scored"),
                 F.avg("risk_score").alias("avg_score"),
                 F.max("risk_score").alias("max_score")))


def latest_score_per_entity_risk(assessments: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The most recent known score of every risk on every entity: greatest
    assessment date on or before the reporting date, then greatest score."""
    d = reporting_date(as_of)
    known = assessments.where(F.col("entity_id").isNotNull() & F.col("risk_id").isNotNull()
                              & F.col("risk_score").isNotNull() & (F.col("assessment_date") <= d))
    best = known.groupBy("entity_id", "risk_id").agg(
        F.max(F.struct("assessment_date", "risk_score")).alias("__b"),
        F.count(F.lit(1)).cast("long").alias("assessments"))
    return best.select("entity_id", "risk_id", F.col("__b.assessment_date").alias("latest_date"),
                       F.col("__b.risk_score").alias("latest_score"), "assessments")


def top_risks_per_entity(latest_scores: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest latest scores of each entity, ties by risk id."""
    ranked = top_n_per_key(latest_scores, "entity_id",
                           [F.desc("latest_score"), F.asc("risk_id")], n)
    return ranked.select("entity_id", "position", "risk_id", "latest_score", "latest_date")


def finding_closure_timeliness(latest: DataFrame) -> DataFrame:
    """Closed findings per severity and closing month: how many closed on
    time, the on-time rate and the mean days late of the late ones."""
    closed = latest.where((F.col("finding_status") == "Closed") & F.col("closed_date").isNotNull()
                          & F.col("due_date").isNotNull())
    late_days = F.datediff("closed_date", "due_date")
    agg = (closed.groupBy("finding_severity", F.trunc("closed_date", "month").alias("month"))
           .agg(F.count(F.lit(1)).cast("long").alias("closed"),
                F.count(F.when(F.col("closed_date") <= F.col("due_date"), F.lit(1))).cast("long").alias("on_time"),
                F.avg(F.when(late_days > 0, late_days)).alias("avg_days_late")))
    return agg.select("finding_severity", "month", "closed", "on_time",
                      (F.col("on_time") / F.col("closed")).alias("on_time_rate"), "avg_days_late")


def month_ends(year: int) -> list[dt.date]:
    """The last day of every month of ``year``."""
    ends = []
    for m in range(1, 13):
        first_next = dt.date(year + (m == 12), m % 12 + 1, 1)
        ends.append(first_next - dt.timedelta(days=1))
    return ends


def risk_evolution_monthly_snapshots(entities: DataFrame, assessments: DataFrame,
                                     reporting_dates: Sequence[dt.date]) -> DataFrame:
    """Current and 3-month band averages, change and trend per entity,
    recomputed at each reporting date with only the assessments made by then.

    The assessments are read once: each row is paired with the few
    reporting dates it can affect (a literal array of dates, exploded), and
    one aggregation by (date, entity) computes every snapshot.
    """
    dates = F.array(*[F.lit(d) for d in reporting_dates])
    known = assessments.where(F.col("entity_id").isNotNull() & F.col("assessment_date").isNotNull())
    paired = (known.select("entity_id", "risk_score", "assessment_date",
                           F.explode(dates).alias("reporting_date"))
              .where(F.col("assessment_date") <= F.col("reporting_date"))
              .where(F.col("assessment_date") >= F.date_sub("reporting_date", 180)))
    r = F.col("reporting_date")
    cur = band_condition("current", "assessment_date", r)
    m3 = band_condition("3m", "assessment_date", r)
    agg = paired.groupBy("reporting_date", "entity_id").agg(
        F.avg(F.when(cur, F.col("risk_score"))).alias("avg_current"),
        F.avg(F.when(m3, F.col("risk_score"))).alias("avg_3m"))
    known_entities = entities.select("entity_id").distinct()
    change = score_change("avg_current", "avg_3m")
    return (agg.join(known_entities, "entity_id", "left_semi")
            .where(F.col("avg_current").isNotNull() | F.col("avg_3m").isNotNull())
            .select("reporting_date", "entity_id", "avg_current", "avg_3m",
                    change.alias("change_3m"), trend_direction(change).alias("trend")))


def risk_score_outliers(audit_risks: DataFrame, finding_risks: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Assessments more than ``z_limit`` population standard deviations from
    the mean score of their risk. Per-risk statistics are an aggregate that
    combines map-side and is joined back (one row per risk)."""
    s = _scores(audit_risks, finding_risks).where(F.col("risk_id").isNotNull() & F.col("risk_score").isNotNull())
    stats = s.groupBy("risk_id").agg(F.avg("risk_score").alias("__mean"),
                                     F.stddev_pop("risk_score").alias("__std"))
    z = (F.col("risk_score") - F.col("__mean")) / F.col("__std")
    return (s.join(stats, "risk_id")
            .where((F.col("__std") > 0) & (F.abs(F.col("risk_score") - F.col("__mean")) > z_limit * F.col("__std")))
            .select("assessment_id", "risk_id", F.col("risk_score").alias("score"), z.alias("z")))


def risk_change_drivers(assessments: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """How much each risk adds to its entity's 3-month score change.

    For entities with scores in the current and the 3-month band. Let P be
    the entity's mean score in the 3-month band. A risk contributes what its
    current scores lie above P, shared among all current scores of the
    entity, less the same for the 3-month band; so the contributions of an
    entity add up to the change of its mean. Everything comes from sums and
    counts per entity and risk, which combine map-side.
    """
    d = reporting_date(as_of)
    hits = {band: band_condition(band, "assessment_date", d) for band in ("current", "3m")}
    sums = [f(F.when(hit, F.col("risk_score"))).alias(f"{name}_{band}")
            for band, hit in hits.items() for name, f in (("sum", F.sum), ("n", F.count))]
    per_risk = (assessments.where("entity_id IS NOT NULL AND risk_score IS NOT NULL").groupBy("entity_id", "risk_id").agg(*sums)
                .where("n_current + n_3m > 0"))
    entity = Window.partitionBy("entity_id")
    totals = per_risk.withColumns({f"all_{c}": F.sum(c).over(entity) for c in ("n_current", "sum_3m", "n_3m")})
    past = F.col("all_sum_3m") / F.col("all_n_3m")

    def above(band: str) -> Column:
        return (F.coalesce(f"sum_{band}", F.lit(0.0)) - past * F.col(f"n_{band}")) / F.col(f"all_n_{band}")

    return totals.where("all_n_current > 0 AND all_n_3m > 0").select(
        "entity_id", "risk_id", F.try_divide("sum_current", "n_current").alias("avg_current"),
        F.try_divide("sum_3m", "n_3m").alias("avg_3m"), F.round(above("current") - above("3m"), 4).alias("contribution"))


def _letter_words(text: str) -> Column:
    """Lower-cased runs of letters of a text; none for NULL."""
    return F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), r"\P{L}+"), lambda w: w != ""), F.lower)


def finding_term_trends(findings: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Findings that mention each word, among those opened in the quarter of
    the reporting date up to that day, and in the quarter before.

    A finding counts once for a word however often its title and description
    have it. Shares are of all findings opened in the quarter, NULL if there
    are none. Words are counted map-side, so common ones gather nowhere.
    """
    d = reporting_date(as_of)
    start = F.trunc(d, "quarter")
    now = (F.col("opened_date") >= start) & (F.col("opened_date") <= d)
    before = (F.col("opened_date") >= F.add_months(start, -3)) & (F.col("opened_date") < start)
    opened = findings.where(now | before).withColumn("__now", F.coalesce(now, F.lit(False)))
    counts = [F.count_if("__now").alias("findings_now"), F.count_if(~F.col("__now")).alias("findings_before")]
    total = opened.agg(*counts).first()
    words = F.array_distinct(F.concat(_letter_words("finding_title"), _letter_words("finding_description")))
    return (opened.select("__now", F.explode(words).alias("word")).groupBy("word").agg(*counts)
            .select("word", "findings_now", "findings_before",
                    F.try_divide("findings_now", F.lit(total.findings_now)).alias("share_now"),
                    F.try_divide("findings_before", F.lit(total.findings_before)).alias("share_before")))
