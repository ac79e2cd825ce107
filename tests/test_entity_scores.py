"""Entity scores and the dashboard page against plain Python on made-up rows."""

import datetime as dt
import random
from statistics import mean

import pytest

from auditlake.plans import analytics, gold, report

AS_OF = dt.date(2026, 12, 31)


@pytest.fixture(scope="module")
def made_up(spark):
    """Silver rows with repeated, unmatched and empty keys, and the scores
    they attribute to entities, found by comparing all rows."""
    rng = random.Random(6)
    audits = [(f"A{rng.randint(1, 25)}", rng.choice(["E1", "E2", "E3", "E4", None])) for _ in range(30)]
    findings = [(f"F{rng.randint(1, 50)}", f"A{rng.randint(1, 28)}", rng.choice(["Amber", "Red"]), rng.choice(["Open", "Closed"])) for _ in range(70)]

    def scores(prefix, n):
        return [(f"{prefix}{rng.randint(1, n)}", f"R{rng.randint(1, 6)}", None, "Credit", rng.choice([None, rng.randint(10, 100) / 10]),
                 rng.choice([None, AS_OF - dt.timedelta(days=rng.choice([-5, 0, 89, 90, 91, 180, 200, 271, 360, 400, 451]))])) for _ in range(150)]

    on_audits, on_findings = scores("A", 28), scores("F", 55)
    expected = [(e, *s[1:]) for s in on_audits for a, e in audits if s[0] == a]
    expected += [(e, *s[1:]) for s in on_findings for f, fa, *_ in findings for a, e in audits if s[0] == f and fa == a]
    columns = "risk_id string, risk_name string, risk_category string, risk_score double, assessment_date date"
    frames = [spark.createDataFrame([(a, e, None, None, None) for a, e in audits],
                                    "audit_id string, entity_id string, actual_end_date date, audit_rating string, audit_status string"),
              spark.createDataFrame(findings, "finding_id string, audit_id string, finding_rag_status string, finding_status string"),
              spark.createDataFrame(on_audits, f"audit_id string, {columns}"), spark.createDataFrame(on_findings, f"finding_id string, {columns}")]
    return frames, expected


def average(expected, entity, low, high, as_of=AS_OF):
    found = [s for e, _, _, _, s, d in expected if e == entity and s is not None and d is not None and low <= (as_of - d).days <= high]
    return mean(found) if found else None


def test_scores_reach_their_entities(spark, made_up):
    frames, expected = made_up
    scores = gold.entity_risk_assessments(*frames)
    assert sorted(map(str, ((r.entity_id, r.risk_id, r.risk_name, r.risk_category, r.risk_score, r.assessment_date) for r in scores.collect()))) \
        == sorted(map(str, expected))
    entities = spark.createDataFrame([(e, e, "Risk", "EMEA", "Process") for e in ("E1", "E2", "E9")], ", ".join(f"{c} string" for c in gold.ENTITY_KEY_COLUMNS))
    got = {r.entity_id: r for r in gold.gold_entity_risk_evolution(entities, *frames, AS_OF).collect()}
    for e, r in got.items():
        bands = [average(expected, e, *band) for band in ((-10**6, 90), (90, 180), (180, 270), (360, 450))]
        assert [r.risk_score_avg_current, r.risk_score_avg_3m_ago, r.risk_score_avg_6m_ago, r.risk_score_avg_12m_ago] == \
            [None if b is None else pytest.approx(b) for b in bands]
        assert (r.high_risk_count or 0) == len({x[1] for x in expected if x[0] == e and (x[4] or 0) >= 8})
        assert (r.total_risks or 0) == len({x[1] for x in expected if x[0] == e})
    latest = {(r.entity_id, r.risk_id): r.latest_score for r in analytics.latest_score_per_entity_risk(scores, AS_OF).collect()}
    want = {}
    for e, risk, _, _, score, day in expected:
        if e and score is not None and day and day <= AS_OF:
            want[e, risk] = max(want.get((e, risk), (day, score)), (day, score))
    assert latest == {k: score for k, (_, score) in want.items()}


def test_page_of_a_selection(spark):
    rows = [("E1", "Risk", "EMEA", 0.5, 2, 3), ("E2", "Risk", "EMEA", -1.0, None, 1), ("E3", "risk", "EMEA", 0.0, 1, 1), ("E4", None, "EMEA", 0.0, 1, 1),
            ("E5", "Operations", "Americas", None, 4, 0), ("E6", "Risk", "APAC", 0.1, 7, 7), ("E0", "Risk", "EMEA", 0.5, 0, 0)]
    df = spark.createDataFrame([(e, e, u, r, "Process", c, "Stable", h, o) for e, u, r, c, h, o in rows],
                               "entity_id string, entity_name string, business_unit string, region string, entity_type string, "
                               "risk_score_change_3m double, risk_trend_direction string, high_risk_count long, open_findings_count long")
    page = report.risk_report(df, ["Operations", "Risk", "Risk"], ["Americas", "EMEA"])
    assert {r.entity_id: r.chart_position for r in page["detail"].collect()} == {"E2": 1, "E0": 2, "E1": 3, "E5": 4}
    assert page["kpis"].first()[:] == (4, 6, 4) and page["ranking"].count() == 4
    assert {(r.facet, r.value): r.entities for r in page["facets"].collect()}["business_unit", None] == 1
    whole, none = report.risk_report(df), report.risk_report(df, ["Legal"])
    assert whole["detail"].count() == 7 and none["kpis"].first()[:] == (0, 0, 0) and none["detail"].count() == 0
