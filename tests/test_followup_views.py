"""Owner follow-up and audit cycle times on small rows built here, with
re-extracted audits, lower-case statuses, reversed and future dates."""

import datetime as dt

from auditlake.plans import analytics, silver
from auditlake.schemas import RAW_COLUMNS

D = dt.date


def test_audit_cycle_times(spark):
    audits = spark.createDataFrame([
        # A-1 is re-extracted: the later row (Completed) counts, once.
        ("A-1", "Internal", "In Progress", D(2026, 1, 1), D(2026, 1, 5), None, D(2026, 2, 1)),
        ("A-1", "Internal", "completed", D(2026, 1, 1), D(2026, 1, 5), D(2026, 3, 6), D(2026, 3, 7)),
        ("A-1", "Internal", "completed", D(2026, 1, 1), D(2026, 1, 5), D(2026, 3, 6), D(2026, 3, 7)),
        ("A-2", "Internal", "Completed", D(2026, 2, 1), D(2026, 2, 1), D(2026, 2, 11), D(2026, 2, 12)),
        ("A-3", "Internal", "Completed", D(2026, 2, 1), D(2026, 2, 1), D(2026, 1, 11), D(2026, 2, 12)),
        ("A-4", "Regulatory", "Completed", D(2026, 2, 1), D(2026, 2, 1), D(2027, 2, 1), D(2026, 2, 12)),
        ("A-5", "Regulatory", "Completed", D(2025, 5, 1), None, D(2025, 6, 1), D(2025, 6, 2)),
        ("A-6", "Regulatory", "Completed", D(2025, 5, 1), D(2025, 4, 1), D(2025, 6, 1), D(2025, 6, 2)),
        ("A-7", "Thematic", "Planned", D(2026, 5, 1), None, None, D(2026, 1, 2)),
    ], "audit_id string, audit_type string, audit_status string, planned_start_date date, "
       "actual_start_date date, actual_end_date date, updated_date date")
    got = {(r.audit_type, r.end_year): (r.completed_audits, r.avg_cycle_days, r.max_cycle_days, r.late_starts)
           for r in analytics.audit_cycle_times(audits, "2026-12-31").collect()}
    assert got == {("Internal", 2026): (2, (60 + 10) / 2, 60, 1), ("Regulatory", 2025): (1, 61.0, 61, 0)}


def test_owner_finding_followup(spark):
    latest = spark.createDataFrame([
        ("F-1", "Ana", "Open", "Critical", D(2026, 6, 1), True),
        ("F-2", "Ana", "In Progress", "Low", D(2026, 9, 1), True),
        ("F-3", "Ana", "Open", "High", D(2027, 3, 1), False),
        ("F-4", "Ana", "Closed", "High", D(2025, 1, 1), False),
        ("F-5", "Bo", "Unknown", "Unknown", None, False),
        ("F-6", None, "Open", "High", D(2026, 1, 1), True),
    ], "finding_id string, owner string, finding_status string, finding_severity string, due_date date, "
       "is_overdue boolean")
    got = {r.owner: tuple(r)[1:] for r in analytics.owner_finding_followup(latest, "2026-12-31").collect()}
    assert got == {"Ana": (3, 2, 1, 2, 1, D(2026, 6, 1), 213), "Bo": (1, 0, 0, 0, 0, None, None)}


def test_backlog_per_unit_and_month(spark):
    latest = spark.createDataFrame([
        ("A1", D(2026, 9, 30), D(2026, 11, 1)), ("A1", D(2026, 9, 1), D(2026, 9, 1)), ("A2", D(2026, 12, 31), None),
        ("A2", D(2026, 11, 2), D(2027, 1, 1)), ("A3", D(2026, 10, 5), None), (None, D(2027, 1, 1), None),
    ], "audit_id string, opened_date date, closed_date date")
    audits = spark.createDataFrame([("A1", "E1"), ("A2", "E2"), ("A3", "E9")], "audit_id string, entity_id string")
    entities = spark.createDataFrame([("E1", "Risk"), ("E2", "RISK")], "entity_id string, business_unit string")
    got = {(r.business_unit, r.month.month): (r.opened, r.closed, r.open_at_end)
           for r in analytics.finding_backlog_trend(latest, audits, entities, "2026-12-31").collect()}
    assert got == {("RISK", 9): (2, 1, 1), ("RISK", 10): (0, 0, 1), ("RISK", 11): (1, 1, 1), ("RISK", 12): (1, 0, 2),
                   (None, 9): (0, 0, 0), (None, 10): (1, 0, 1), (None, 11): (0, 0, 1), (None, 12): (0, 0, 1)}
    assert analytics.finding_backlog_trend(latest.limit(0), audits, entities, "2026-12-31").count() == 0


def test_coverage_counts_the_latest_row_of_each_audit(spark):
    def audit(n, aid, eid, status, planned, end, updated):
        known = {"audit_id": aid, "entity_id": eid, "audit_status": status, "planned_start_date": planned,
                 "actual_end_date": end, "updated_date": updated}
        return tuple(known.get(c) for c in RAW_COLUMNS["audits"]) + (n,)
    bronze = spark.createDataFrame([
        audit(1, "A1", "E1", "Planned", "2027-02-01", None, "2026-01-01"),
        audit(2, "A1", "E1", "completed", "2026-02-01", "2026-12-21", "2026-01-01"),
        audit(3, "A1", "E1", "Cancelled", "2026-02-01", None, None),
        audit(4, "A2", "E1", "Completed", "2026-02-01", "2027-01-01", "2026-01-01"),
        audit(5, "A3", "E2", "PLANNED ", "2027-03-01", None, "2026-01-01"),
        audit(6, "A4", "E2", "Planned", "2026-12-31", None, "2026-01-01"),
    ], ", ".join(f"{c} string" for c in RAW_COLUMNS["audits"]) + ", _source_row_num long")
    entities = spark.createDataFrame([("E1",), ("E1",), ("E2",), ("E3",)], "entity_id string")
    gold = spark.createDataFrame([("E1", 7.5, 2)], "entity_id string, risk_score_avg_current double, high_risk_count long")
    got = {r.entity_id: tuple(r)[1:] for r in analytics.audit_coverage(
        entities, silver.silver_latest(bronze, "audits"), gold, "2026-12-31").collect()}
    assert got == {"E1": (2, D(2026, 12, 21), 10, None, 7.5, 2), "E2": (0, None, None, D(2027, 3, 1), None, None),
                   "E3": (0, None, None, None, None, None)}
