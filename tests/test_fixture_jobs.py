"""Silver, gold and report jobs on the hand-made fixture."""

import datetime as dt

import pytest

from auditlake.plans import gold, report, silver
from tests.fixture_rows import AS_OF, FINDINGS, bronze_frames

D = dt.date


@pytest.fixture(scope="module")
def layers(spark):
    b = bronze_frames(spark)
    s = {"findings": silver.silver_findings(b["findings"], AS_OF)}
    for t, build in silver.SILVER_BUILDERS.items():
        s[t] = build(b[t])
    return b, s


def test_silver_findings_normalises_and_validates(layers):
    _, s = layers
    got = {r.finding_id: (r.finding_status, r.finding_severity, r.finding_rag_status, r.days_open,
                          r.is_overdue)
           for r in s["findings"].collect()}
    assert got == {
        "F1": ("Open", "High", "Amber", 29, True),
        "F2": ("In Progress", "Low", "Amber", 20, False),
        "F3": ("Closed", "Critical", "Amber", 0, False),
        "F4": ("Unknown", "Unknown", "Unknown", 30, True),
        "F5": ("Closed", "Medium", "Green", 10, False),
        "F6": ("Open", "Low", "Red", -5, False),
        "F7": ("Open", "Low", "Amber", 1, False),
    }


def test_silver_findings_raw_columns_are_trimmed_upper(layers):
    _, s = layers
    f1 = s["findings"].where("finding_id = 'F1'").first()
    assert (f1.finding_status_raw, f1.finding_rag_status_raw) == ("OPEN", "AMBER FLAG")
    assert s["findings"].columns[-5:] == ["finding_rag_status", "finding_status", "finding_severity",
                                          "days_open", "is_overdue"]


def test_rejects_name_first_broken_rule(layers):
    b, _ = layers
    got = {(r.finding_id, r.reject_reason) for r in silver.finding_rejects(b["findings"]).collect()}
    assert got == {("F8", "closed_before_opened"), ("F9", "invalid_opened_date"),
                   ("F10", "missing_audit_id"), (None, "missing_finding_id")}


def test_rejects_and_silver_account_for_every_row(layers):
    b, s = layers
    assert s["findings"].count() + silver.finding_rejects(b["findings"]).count() == len(FINDINGS)


def test_gold_entity_risk_evolution(layers):
    _, s = layers
    g = gold.gold_entity_risk_evolution(s["auditable_entities"], s["audits"], s["findings"],
                                        s["audit_risks"], s["finding_risks"], AS_OF)
    got = {r.entity_id: r for r in g.collect()}
    e1 = got["E1"]
    assert (e1.risk_score_avg_current, e1.risk_score_avg_3m_ago, e1.risk_score_change_3m) == (8.0, 6.0, 2.0)
    assert (e1.risk_score_avg_6m_ago, e1.risk_score_change_6m) == (5.0, 3.0)
    assert (e1.risk_score_avg_12m_ago, e1.risk_score_change_12m) == (5.0, 3.0)
    assert (e1.total_risks, e1.high_risk_count, e1.amber_findings_count, e1.open_findings_count) == (6, 2, 3, 1)
    assert (e1.latest_audit_rating, e1.latest_audit_end_date, e1.risk_trend_direction) == (
        "Unsatisfactory", D(2025, 7, 15), "Deteriorating")
    e2 = got["E2"]
    assert (e2.risk_score_avg_current, e2.risk_score_avg_3m_ago, e2.risk_score_change_3m) == (3.0, 7.75, -4.75)
    assert e2.risk_score_avg_6m_ago is None and e2.risk_score_change_12m is None
    assert (e2.total_risks, e2.high_risk_count, e2.amber_findings_count, e2.open_findings_count) == (2, 0, 0, 1)
    assert (e2.latest_audit_rating, e2.latest_audit_end_date, e2.risk_trend_direction) == (
        "Needs Improvement", None, "Improving")
    e3 = got["E3"]
    assert e3.total_risks is None and e3.high_risk_count is None and e3.risk_score_avg_current is None
    assert (e3.amber_findings_count, e3.open_findings_count, e3.risk_trend_direction) == (0, 0, "Stable")
    assert e3.latest_audit_rating is None
    e4 = got["E4"]
    assert (e4.risk_score_avg_current, e4.risk_score_avg_3m_ago, e4.risk_score_change_3m) == (5.5, 5.0, 0.5)
    assert (e4.total_risks, e4.high_risk_count, e4.risk_trend_direction) == (1, 0, "Stable")
    assert (e4.latest_audit_rating, e4.latest_audit_end_date) == ("Unsatisfactory", D(2025, 5, 1))
    assert all(r.reporting_date == AS_OF for r in got.values())
    assert g.columns == gold.GOLD_RISK_COLUMNS


def test_gold_amber_findings(layers):
    _, s = layers
    g = gold.gold_amber_findings(s["findings"], s["audits"], s["auditable_entities"], s["auditors"],
                                 s["finding_risks"])
    got = {(r.finding_id, r.audit_id, r.entity_id, r.lead_auditor_name, r.linked_risk_count)
           for r in g.collect()}
    assert got == {("F1", "A1", "E1", "Auditor One", 2), ("F2", "A2", "E1", None, 0),
                   ("F3", "A1", "E1", "Auditor One", 0)}


def test_gold_amber_counts_a_finding_loaded_twice_double(spark):
    b = bronze_frames(spark, {"findings": FINDINGS + [FINDINGS[0]]})
    f = silver.silver_findings(b["findings"], AS_OF)
    s = {t: build(b[t]) for t, build in silver.SILVER_BUILDERS.items()}
    g = gold.gold_amber_findings(f, s["audits"], s["auditable_entities"], s["auditors"], s["finding_risks"])
    rows = g.where("finding_id = 'F1'").collect()
    assert len(rows) == 1 and rows[0].linked_risk_count == 4


def test_reports(layers):
    _, s = layers
    g = gold.gold_entity_risk_evolution(s["auditable_entities"], s["audits"], s["findings"],
                                        s["audit_risks"], s["finding_risks"], AS_OF)
    kpis = {r.case_id: (r.entities, r.high_risks, r.open_findings)
            for r in report.risk_report_kpis(g, {"none": ([], []), "risk_apac": (["Risk"], ["APAC"]),
                                                 "ops_emea": (["Operations"], ["EMEA"])}).collect()}
    assert kpis == {"none": (4, 2, 2), "risk_apac": (1, 0, 0), "ops_emea": (0, 0, 0)}
    ranking = [r.entity_id for r in report.risk_report_ranking(g).orderBy("position").collect()]
    assert ranking == ["E2", "E4", "E1", "E3"]
    facets = {(r.facet, r.value): r.entities for r in report.risk_report_facets(g).collect()}
    assert facets == {("business_unit", "Risk"): 3, ("business_unit", "Operations"): 1,
                      ("region", "EMEA"): 2, ("region", "APAC"): 2}
    rollup = {(r.level, r.region, r.business_unit): r.entities for r in report.entity_risk_rollup(g).collect()}
    assert rollup[("all", None, None)] == 4
    assert rollup[("region", "APAC", None)] == 2
    assert rollup[("region_unit", "EMEA", "Risk")] == 2
