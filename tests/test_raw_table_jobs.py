"""Data-quality and change-feed jobs against their DuckDB statements, over
the sf0.01 tables and the small tables with odd rows."""

import os

import pytest

from auditlake import jobs
from auditlake.plans import changes


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_dedup_is_idempotent(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.01/finding_updates.parquet")
    once = changes.finding_changes_dedup(feed)
    twice = changes.finding_changes_dedup(once)
    assert once.count() == twice.count() == feed.select("change_id").distinct().count()


def test_late_changes_against_brute_force(spark):
    # Made-up feed: arrivals share minutes, seconds, milliseconds and exact
    # instants (one instant holds many changes), events run up to two days late.
    import datetime as dt
    import random

    rng = random.Random(11)
    base = dt.datetime(2026, 6, 1)
    offsets = [0, 1, 999, 1000, 1001, 999_999, 1_000_000, 59_999_999, 60_000_000, 61_000_001]
    rows = []
    for i in range(600):
        ingest = base + dt.timedelta(minutes=rng.randrange(0, 4000),
                                     microseconds=rng.choice(offsets))
        if i % 5 == 0:
            ingest = base + dt.timedelta(minutes=1500)
        event = ingest - dt.timedelta(minutes=rng.choice([0, 1, 30, 60 * 23, 60 * 25, 60 * 48]))
        rows.append((i, "UPDATE", event.replace(second=0, microsecond=0), ingest, f"FND-{i % 40}",
                     None, "Open", None, None, None, None, None))
    feed = spark.createDataFrame(rows, spark.read.parquet(
        f"{os.environ['TEST_DATA_DIR']}/sf0.01/finding_updates.parquet").schema)
    got = {(r.change_id, r.watermark, r.delay_minutes) for r in changes.late_change_report(feed).collect()}
    want = set()
    for cid, _, event, ingest, *_ in rows:
        earlier = [e for _, _, e, t, *_ in rows if t < ingest]
        if earlier:
            mark = max(earlier) - dt.timedelta(hours=24)
            if event < mark:
                want.add((cid, mark, int((ingest - event).total_seconds() // 60)))
    assert want and got == want


def test_due_date_extensions_on_built_rows(spark, data_dir):
    # Made-up changes of two findings, listed out of event order, with a
    # repeated delivery, a pull-in, a junk date and a DELETE in between.
    import datetime as dt

    t = dt.datetime(2026, 6, 1)
    rows = [
        (1, "INSERT", t, t, "F-1", "A", "Open", None, None, "2026-07-01", None, "o"),
        (3, "UPDATE", t + dt.timedelta(days=2), t, "F-1", "A", "Open", None, None, "n/a", None, "o"),
        (2, "UPDATE", t + dt.timedelta(days=1), t, "F-1", "A", "Open", None, None, " 2026-07-11 ", None, "o"),
        (2, "UPDATE", t + dt.timedelta(days=1), t, "F-1", "A", "Open", None, None, " 2026-07-11 ", None, "o"),
        (4, "UPDATE", t + dt.timedelta(days=3), t, "F-1", "A", "Open", None, None, "2026-07-05", None, "o"),
        (5, "DELETE", t + dt.timedelta(days=4), t, "F-1", None, None, None, None, None, None, None),
        (6, "UPDATE", t + dt.timedelta(days=5), t, "F-1", "A", "Open", None, None, "2026-07-20", None, "o"),
        (7, "INSERT", t, t, "F-2", "A", "Open", None, None, "2026-07-01", None, "o"),
        (8, "UPDATE", t + dt.timedelta(days=1), t, "F-2", "A", "Open", None, None, "2026-06-20", None, "o"),
    ]
    schema = spark.read.parquet(f"{data_dir}/sf0.01/finding_updates.parquet").schema
    got = [tuple(r) for r in changes.due_date_extensions(spark.createDataFrame(rows, schema)).collect()]
    # F-1: +10 days (07-01 to 07-11), then after the pull-in to 07-05, +15 days.
    assert got == [("F-1", 2, dt.date(2026, 7, 1), dt.date(2026, 7, 20), 25)]
