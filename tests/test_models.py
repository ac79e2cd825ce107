"""Severity suggestions and overdue likelihoods on made-up findings, with and
without a signal to learn."""

import datetime as dt
import random

import pytest

from auditlake.plans import models

COLUMNS = ("finding_id string, audit_id string, finding_title string, finding_description string, "
           "finding_status string, finding_severity string, finding_rag_status string, "
           "opened_date date, due_date date, closed_date date")
OPENED = dt.date(2026, 1, 1)
WORDS = "control review access change backup vendor payment approval".split()
TELLING = {"Critical": "breach", "High": "outage", "Medium": "delay", "Low": "typo"}


def findings(spark, telling):
    """Made-up findings. With ``telling``, a word gives the severity away and
    critical ones close late; otherwise words, severity and delay are random."""
    rng = random.Random(4)
    rows = []
    for i in range(800):
        severity = rng.choice(["Critical", "High", "Medium", "Low", "Low"])
        hint = TELLING[severity] if telling else rng.choice(list(TELLING.values()))
        late = severity == "Critical" if telling else rng.random() < 0.3
        due = OPENED + dt.timedelta(days=30)
        recorded = "Unknown" if i % 10 == 0 else severity
        closed = None if i % 10 == 1 else due + dt.timedelta(days=5 if late else -5)
        rows.append((f"{severity}-{i}", "A1", f"{rng.choice(WORDS)} {hint}", " ".join(rng.choices(WORDS, k=5)),
                     "Closed" if closed else "Open", recorded, "Amber", OPENED, due, closed))
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def sides(spark):
    return (spark.createDataFrame([("A1", "E1", "Internal")], "audit_id string, entity_id string, audit_type string"),
            spark.createDataFrame([("E1", "Risk", "EMEA")], "entity_id string, business_unit string, region string"))


def test_severity_told_by_a_word_is_learned(spark):
    suggestions, accuracy = models.finding_severity_classifier(findings(spark, telling=True))
    rows = suggestions.collect()
    assert accuracy > 0.9 and len(rows) == 80
    assert sum(r.finding_id.startswith(r.suggested_severity) for r in rows) > 72


def test_no_severity_is_suggested_without_a_signal(spark):
    rows = models.finding_severity_classifier(findings(spark, telling=False))[0].collect()
    assert len(rows) == 80 and all(r.suggested_severity is None and r.confidence is None for r in rows)
    nothing = findings(spark, telling=False).where("finding_severity = 'Unknown'")
    assert models.finding_severity_classifier(nothing)[0].where("suggested_severity IS NULL").count() == 80


def test_late_closers_rank_first_and_missed_dates_are_certain(spark, sides):
    data = findings(spark, telling=True)
    scores, auc = models.overdue_likelihood_model(data, *sides, as_of="2026-01-31")
    by = {r.finding_id: r.overdue_probability for r in scores.collect()}
    critical = [p for f, p in by.items() if f.startswith("Critical")]
    assert auc > 0.95 and len(by) == 80
    assert min(critical) > max(p for f, p in by.items() if not f.startswith("Critical"))
    late, _ = models.overdue_likelihood_model(data, *sides, as_of="2026-02-01")
    assert {(r.overdue_probability, r.already_overdue) for r in late.collect()} == {(1.0, True)}
