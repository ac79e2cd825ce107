"""Restated month ends on small change feeds built here, with late, repeated
and deleting changes, and against plain Python on the given feed."""

import datetime as dt
from collections import Counter

from auditlake.plans.restatement import MONTHS, STATUSES, restated_month_ends

UTC = dt.timezone.utc
FEED = "change_id long, op string, event_ts timestamp, ingest_ts timestamp, finding_id string, finding_status string"


def figures(df):
    return {(r.month, r.finding_status): (r.reported, r.restated, r.added, r.removed) for r in df.collect()}


def test_late_changes_restate_a_month(spark):
    def at(month, day):
        return dt.datetime(2026, month, day, tzinfo=UTC)

    rows = [(1, "INSERT", at(7, 1), at(7, 1), "F-1", " open "), (2, "UPDATE", at(7, 30), at(8, 2), "F-1", "CLOSED"),
            (2, "UPDATE", at(7, 30), at(8, 2), "F-1", "CLOSED"), (3, "INSERT", at(7, 5), at(7, 5), "F-2", "Open"),
            (4, "DELETE", at(8, 1), at(8, 1), "F-2", None), (5, "INSERT", at(7, 31), at(8, 1), "F-3", None)]
    got = figures(restated_month_ends(spark.createDataFrame(rows, FEED)))
    july, august = MONTHS[:2]
    assert len(got) == 24
    assert [got[july, s] for s in STATUSES] == [(2, 1, 0, 1), (0, 0, 0, 0), (0, 1, 1, 0), (0, 1, 1, 0)]
    assert [got[august, s] for s in STATUSES] == [(0, 0, 0, 0), (0, 0, 0, 0), (1, 1, 0, 0), (1, 1, 0, 0)]
    assert set(figures(restated_month_ends(spark.createDataFrame([], FEED))).values()) == {(0, 0, 0, 0)}


def test_given_feed_equals_a_replay(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/finding_updates.parquet")
    got = figures(restated_month_ends(feed))
    # Outer spaces and case don't matter; tabs and inner spaces do.
    spelled = {"open": "Open", "in progress": "In Progress", "closed": "Closed"}
    changes = sorted({(r.event_ts, r.change_id, r.ingest_ts, r.finding_id, r.op, r.finding_status) for r in feed.collect()},
                     key=lambda c: c[:2])
    for month, end in zip(MONTHS, MONTHS[1:] + (dt.date(2027, 1, 1),)):
        then, now = {}, {}
        for event, _, ingest, finding, op, status in changes:
            name = None if op == "DELETE" else spelled.get((status or "").strip(" \u00a0").lower(), "Unknown")
            if event.date() < end:
                now[finding] = name
                if ingest.date() < end:
                    then[finding] = name
        reported, restated = Counter(then.values()), Counter(now.values())
        for s in STATUSES:
            assert got[month, s][:2] == (reported[s], restated[s])
            assert got[month, s][1] == got[month, s][0] + got[month, s][2] - got[month, s][3]
