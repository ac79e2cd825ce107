"""Jobs over findings, risks and the change feed on small rows made up here."""

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from auditlake import streaming
from auditlake.plans import analytics, changes, provenance
from auditlake.schemas import CHANGE_FEED_SCHEMA
from auditlake.sources import KeyedTable
from tests.test_daily_delivery import tables

FINDINGS = ("finding_id string, audit_id string, finding_status string, finding_severity string, finding_rag_status string, "
            "due_date date, closed_date date, owner string")
D = dt.date


def change(n, finding, op="UPDATE", minute=None, **more):
    at = dt.datetime(2026, 12, 1) + dt.timedelta(minutes=n if minute is None else minute)
    row = {"change_id": n, "op": op, "event_ts": at, "ingest_ts": at, "finding_id": finding, "audit_id": "A1", "finding_status": " open ",
           "finding_severity": "HIGH", "finding_rag_status": "A", "due_date": "2026-12-24", "closed_date": None, "owner": " Ann "}
    return tuple((row | (dict.fromkeys(list(row)[5:]) if op == "DELETE" else {}) | more)[f.name] for f in CHANGE_FEED_SCHEMA)


def test_reconciliation_has_all_outcomes(spark):
    same = ("A1", "Open", "High", "Amber", D(2026, 12, 24), None, "Ann")
    findings = spark.createDataFrame([("F1", *same), ("F2", "a1", *same[1:5], D(2026, 12, 25), None), ("F3", *same), ("F9", *same)], FINDINGS)
    feed = [change(1, "F1", finding_status="Closed"), change(2, "F1"), change(2, "F1"), change(3, "F2"), change(4, "F3", "DELETE"),
            change(5, "F4", "DELETE"), change(6, "F5", "INSERT")]
    got = {r.finding_id: (r.outcome, r.differing) for r in changes.feed_extract_reconciliation(
        findings, spark.createDataFrame(feed, CHANGE_FEED_SCHEMA)).collect()}
    assert got == {"F1": ("equal", []), "F2": ("different", ["audit_id", "closed_date", "owner"]), "F3": ("not_deleted", []),
                   "F4": ("deleted", []), "F5": ("missing", [])}


def test_changes_are_applied_in_place(spark, workdir):
    findings = spark.createDataFrame([(f"F{i}", "A1", "Open", "Low", "Green", None, None, None) for i in range(40)], FINDINGS)
    table = KeyedTable(f"{workdir}/findings", "finding_id")
    changes.start_current_state(table, findings, buckets=32)
    files = table.files(spark)
    first = [change(1, "F1", "INSERT"), change(2, "F2", "DELETE", minute=9), change(3, "F3", minute=5), change(4, "F3", minute=4), change(5, "N1")]
    changes.apply_changes(table, spark.createDataFrame(first, CHANGE_FEED_SCHEMA))
    rows = {r.finding_id: r for r in changes.current_findings(spark, table).collect()}
    assert rows.keys() == {f"F{i}" for i in range(40)} - {"F2"} | {"N1"}
    assert rows["F3"].last_change_id == 3 and rows["N1"].owner == "Ann" and rows["F4"].last_change_id is None
    now = table.files(spark)
    assert 0 < sum(now[b] != f for b, f in files.items()) <= 5
    # Older changes that come late or again do not bring a deleted finding back.
    late = spark.createDataFrame([*first, change(6, "F2", minute=8)], CHANGE_FEED_SCHEMA)
    assert changes.apply_changes(table, late).count() == 0 and table.files(spark) == now


def test_drivers_add_up_to_the_change(spark):
    def scores(entity, risk, age, *values):
        return [(entity, risk, v, D(2026, 12, 31) - dt.timedelta(days=age)) for v in values]

    rows = (scores("E1", "X", 10, 5.0, 7.0) + scores("E1", "X", 100, 4.0) + scores("E1", "Y", 120, 2.0) + scores("E1", "Z", 90, 3.0)
            + scores("E2", "X", 10, 1.0) + scores("E3", "X", 100, 1.0) + scores(None, "X", 10, 1.0) + scores("E1", "W", 300, 9.0))
    df = spark.createDataFrame(rows + [("E1", "X", None, D(2026, 12, 30))], "entity_id string, risk_id string, risk_score double, assessment_date date")
    got = {(r.entity_id, r.risk_id): r for r in analytics.risk_change_drivers(df, "2026-12-31").collect()}
    assert got.keys() == {("E1", "X"), ("E1", "Y"), ("E1", "Z")}
    # Now 5, 7 and 3, mean 5; before 4, 2 and 3, mean 3.
    assert [got["E1", r].contribution for r in "XYZ"] == pytest.approx([(2 + 4) / 3 - 1 / 3, 1 / 3, 0], abs=1e-4)
    assert (got["E1", "X"].avg_current, got["E1", "Y"].avg_current, got["E1", "Y"].avg_3m) == (6.0, None, 2.0)


def test_term_trends_match_plain_counting(spark):
    rows = [("Ärger mit Zugang", "Zugang fehlt; ZUGANG!", "2026-10-01"), ("a-b's x2y", None, "2026-12-31"), (None, "Zugang", "2026-09-30"),
            ("123", "", "2026-07-01"), ("old", "old", "2026-06-30"), ("future", None, "2027-01-01"), ("none", None, None)]
    df = spark.createDataFrame(rows, "finding_title string, finding_description string, d string").withColumn("opened_date", F.to_date("d"))
    want = {}
    for title, text, day in rows:
        if day and "2026-07-01" <= day <= "2026-12-31":
            for word in {w.lower() for t in (title, text) for w in re.findall(r"[^\W\d_]+", t or "")}:
                want.setdefault(word, Counter())[day >= "2026-10-01"] += 1
    got = {r.word: r for r in analytics.finding_term_trends(df, "2026-12-31").collect()}
    assert {w: (r.findings_now, r.findings_before) for w, r in got.items()} == {w: (c[True], c[False]) for w, c in want.items()}
    assert got["zugang"].share_now == 0.5 and got["zugang"].share_before == 0.5


def test_amber_findings_lead_to_all_their_rows(spark):
    finding = {"finding_status": "Open", "opened_date": "2026-01-01", "finding_rag_status": "amber "}
    rows = tables(spark, {
        "auditable_entities": [{"entity_id": "E1"}, {"entity_id": "E1"}, {"entity_id": "E2"}],
        "auditors": [{"auditor_id": "U1"}, {"auditor_id": "U2"}],
        "audits": [{"audit_id": "A1", "entity_id": "E1", "lead_auditor_id": "U2"}, {"audit_id": "A1", "entity_id": "gone"},
                   {"audit_id": "A2", "entity_id": "gone"}, {"audit_id": "A1", "entity_id": "E1", "lead_auditor_id": "nobody"}],
        "findings": [finding | {"finding_id": "F1", "audit_id": "A1"}, finding | {"finding_id": "F1", "audit_id": "A1"},
                     finding | {"finding_id": "F1", "audit_id": "A1", "finding_rag_status": "Red"}, finding | {"finding_id": "F2", "audit_id": "A2"}],
        "finding_risks": [{"finding_risk_id": "R1", "finding_id": "F1"}, {"finding_id": "F1"}, {"finding_risk_id": "R3", "finding_id": "F2"}],
    })
    got = sorted((r.finding_id, r._source_file, r._source_row_num) for r in provenance.amber_finding_lineage(rows, "2026-12-31").collect())
    assert got == [("F1", "auditable_entities", 1), ("F1", "auditable_entities", 2), ("F1", "auditors", 2), ("F1", "audits", 1),
                   ("F1", "audits", 4), ("F1", "finding_risks", 1), ("F1", "findings", 1), ("F1", "findings", 2)]


def test_each_alert_is_written_once(spark, workdir):
    def delivered(n, *rows):
        spark.createDataFrame(rows, CHANGE_FEED_SCHEMA).write.parquet(f"{workdir}/feed/d{n}")

    spark.createDataFrame([("A1", "E1", "U1")], "audit_id string, entity_id string, lead_auditor_id string").write.parquet(f"{workdir}/audits")
    spark.createDataFrame([("U1", "Ann", "a@x.invalid")], "auditor_id string, auditor_name string, email string").write.parquet(f"{workdir}/auditors")

    def run():
        streaming.run_critical_finding_alerts(spark, f"{workdir}/feed/d*", *(spark.read.parquet(f"{workdir}/{t}") for t in ("audits", "auditors")),
                                              f"{workdir}/alerts", f"{workdir}/progress")

    critical = {"finding_severity": " critical"}
    delivered(1, change(1, "F1", **critical), change(1, "F1", **critical), change(2, "F2"), change(3, "F3", "DELETE"))
    run()
    delivered(2, change(1, "F1", **critical), change(4, "F1", minute=0, finding_status="?", audit_id="A7", **critical),
              change(5, "F1", finding_status="closed", **critical))
    run()
    run()
    got = {r.change_id: r for r in spark.read.parquet(f"{workdir}/alerts").collect()}
    assert spark.read.parquet(f"{workdir}/alerts").count() == 2 and got.keys() == {1, 4}
    assert got[1].lead_auditor_email == "a@x.invalid" and got[1].entity_id == "E1" and got[4].audit_id == "A7" and got[4].entity_id is None
