"""Streaming jobs on a small made-up change feed, and the similarity,
component and sampling operators against brute force."""

import datetime as dt
import itertools
import random
import re

from pyspark.sql import functions as F

from auditlake import streaming
from auditlake.operators.components import connected_components
from auditlake.operators.sampling import stratified_sample
from auditlake.plans import changes, duplicates
from auditlake.schemas import CHANGE_FEED_SCHEMA

T0 = dt.datetime(2026, 7, 1, 0, 0)


def change(cid, op, minute, arrive, fid, audit="A1", status="Open"):
    ev, ing = T0 + dt.timedelta(minutes=minute), T0 + dt.timedelta(minutes=arrive)
    if op == "DELETE":
        return (cid, op, ev, ing, fid, None, None, None, None, None, None, None)
    return (cid, op, ev, ing, fid, audit, status, "High", "Amber", "2026-09-01", None, " Owner ")


# Made-up feed: a late change (5) that must not override the newer one, a
# repeated delivery (2), a delete and an update after it, and two changes
# of one finding at the same instant.
FIRST = [
    change(1, "INSERT", 0, 1, "F1", status="Open"),
    change(2, "UPDATE", 10, 11, "F1", status=" closed "),
    change(2, "UPDATE", 10, 11, "F1", status=" closed "),
    change(3, "INSERT", 20, 21, "F2", audit="A2"),
    change(4, "DELETE", 30, 31, "F2"),
]
SECOND = [
    change(5, "UPDATE", 5, 3000, "F1", status="In Progress"),
    change(6, "UPDATE", 40, 3001, "F2", audit="A2", status="In Progress"),
    change(7, "UPDATE", 50, 3002, "F3", audit="A1", status="Open"),
    change(8, "UPDATE", 50, 3002, "F3", audit="A1", status="Closed"),
]


def write(spark, rows, path):
    spark.createDataFrame(rows, CHANGE_FEED_SCHEMA).write.mode("overwrite").parquet(path)


def test_state_stream_resumes_after_stop(spark, workdir):
    src, sink, ck = f"{workdir}/src", f"{workdir}/sink", f"{workdir}/ck"
    write(spark, FIRST, f"{src}/d0001")
    streaming.run_findings_state_stream(spark, f"{src}/d*", sink, ck)
    first = {r.finding_id: r for r in streaming.read_finding_state(spark, sink).collect()}
    assert first["F1"].finding_status == "Closed" and first["F2"].is_deleted
    write(spark, SECOND, f"{src}/d0002")
    streaming.run_findings_state_stream(spark, f"{src}/d*", sink, ck)
    got = {r.finding_id: (r.op, r.change_id, r.finding_status, r.is_deleted, r.applied_changes)
           for r in streaming.read_finding_state(spark, sink).collect()}
    assert got == {"F1": ("UPDATE", 2, "Closed", False, 3), "F2": ("UPDATE", 6, "In Progress", False, 3),
                   "F3": ("UPDATE", 8, "Closed", False, 2)}
    batch = {r.finding_id: r.change_id for r in changes.last_changes(
        changes.normalised_changes(spark.createDataFrame(FIRST + SECOND, CHANGE_FEED_SCHEMA))).collect()}
    assert batch == {k: v[1] for k, v in got.items()}


def test_open_findings_per_audit_stream(spark, workdir):
    src, sink, ck = f"{workdir}/src", f"{workdir}/sink", f"{workdir}/ck"
    write(spark, FIRST, f"{src}/d0001")
    streaming.run_open_findings_per_audit_stream(spark, f"{src}/d*", sink, ck)
    write(spark, SECOND, f"{src}/d0002")
    streaming.run_open_findings_per_audit_stream(spark, f"{src}/d*", sink, ck)
    got = {r.audit_id: (r.open_findings, r.in_progress, r.closed)
           for r in streaming.read_open_findings_per_audit(spark, sink).collect()}
    assert got == {"A1": (0, 0, 2), "A2": (0, 1, 0)}


# Made-up backlog for the test: 400 changes over 20 days, findings that move
# between audits, repeats, deletes, and a last change of the only finding of "gone".
def backlog():
    rng = random.Random(9)
    rows = [change(i, rng.choice(["UPDATE", "UPDATE", "DELETE"]), rng.randrange(30_000), 70 * i, f"F{rng.randrange(60)}",
                   audit=rng.choice(["A1", "A2", "A3", None]), status=rng.choice(["Open", "closed", "in progress", None]))
            for i in range(100, 500)]
    return rows + rows[::9] + [change(1, "INSERT", 0, 1, "G", audit="gone"), change(2, "UPDATE", 5, 6, "G", audit="A1", status="?")]


def test_streams_lose_nothing_whatever_the_order_of_deliveries(spark, workdir, monkeypatch):
    from auditlake.streaming import finding_state
    monkeypatch.setattr(finding_state, "SNAPSHOT_BATCHES", 3)
    rows, src = sorted(backlog(), key=lambda r: r[3]), f"{workdir}/src"
    for n, part in enumerate([4, 1, 5, 0, 3, 2]):
        write(spark, rows[part::6] if part % 2 else rows[part * 85:(part + 1) * 85], f"{src}/d{n}")
    taken = spark.read.parquet(f"{src}/d*").distinct().collect()
    last = {}
    for r in sorted(taken, key=lambda r: (r.event_ts, r.change_id)):
        last[r.finding_id] = r
    streaming.run_findings_state_stream(spark, f"{src}/d*", f"{workdir}/s", f"{workdir}/c1", files_per_trigger=1)
    got = streaming.read_finding_state(spark, f"{workdir}/s").collect()
    assert {r.finding_id: r.change_id for r in got} == {k: r.change_id for k, r in last.items()}
    assert sum(r.applied_changes for r in got) == len(taken)
    streaming.run_open_findings_per_audit_stream(spark, f"{src}/d*", f"{workdir}/a", f"{workdir}/c2", files_per_trigger=7)
    want = {r.audit_id: [0, 0, 0] for r in taken if r.audit_id}
    for r in last.values():
        if r.op != "DELETE" and r.audit_id and r.finding_status in ("Open", "in progress", "closed"):
            want[r.audit_id][["Open", "in progress", "closed"].index(r.finding_status)] += 1
    counts = streaming.read_open_findings_per_audit(spark, f"{workdir}/a").collect()
    assert {r.audit_id: [r.open_findings, r.in_progress, r.closed] for r in counts} == want


def test_daily_counts_stream_counts_each_change_once(spark, workdir):
    src, sink, ck = f"{workdir}/src", f"{workdir}/sink", f"{workdir}/ck"
    write(spark, FIRST, f"{src}/d0001")
    streaming.run_daily_change_counts_stream(spark, f"{src}/d*", sink, ck)
    write(spark, SECOND + FIRST[:1], f"{src}/d0002")
    streaming.run_daily_change_counts_stream(spark, f"{src}/d*", sink, ck)
    got = {(r.event_day, r.op): (r.changes, r.findings)
           for r in streaming.read_daily_change_counts(spark, sink).collect()}
    assert got == {(dt.date(2026, 7, 1), "INSERT"): (2, 2), (dt.date(2026, 7, 1), "UPDATE"): (5, 3),
                   (dt.date(2026, 7, 1), "DELETE"): (1, 1)}


def test_late_change_report_on_made_up_feed(spark):
    two_days_late = change(9, "UPDATE", -2880, 3003, "F4")
    feed = spark.createDataFrame(FIRST + SECOND + [two_days_late], CHANGE_FEED_SCHEMA)
    late = {r.change_id: (r.delay_minutes, r.watermark) for r in changes.late_change_report(feed).collect()}
    assert late == {9: (5883, T0 + dt.timedelta(minutes=50) - dt.timedelta(hours=24))}


# Made-up finding texts for the similarity tests.
WORDS = "control review access change backup vendor payment approval segregation duties log policy".split()


def made_up_texts(n, seed=3):
    rng = random.Random(seed)
    base = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(2, 30))) for _ in range(n)]
    out = []
    for i, t in enumerate(base):
        out.append((f"F{i:03d}", f"A{i % 3}", t))
        if i % 4 == 0:
            out.append((f"F{i:03d}b", f"A{i % 3}", t.upper()))
        if i % 5 == 0:
            out.append((f"F{i:03d}c", f"A{i % 3}", t + " extra words here"))
    return out


def text_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))}


def brute_force(rows, threshold):
    pairs = {}
    by = {}
    for fid, aid, t in rows:
        by.setdefault(aid, []).append((fid, text_shingles(t)))
    for docs in by.values():
        for (a, sa), (b, sb) in itertools.combinations(sorted(docs), 2):
            j = len(sa & sb) / len(sa | sb)
            if j >= threshold:
                pairs[(a, b)] = j
    return pairs


def test_clusters_of_a_long_chain_and_of_many_equal_texts(spark):
    # Made-up texts: each one of the chain drops a word of the one before and adds another.
    chain = [(f"C{i:05d}", "A1", " ".join(f"w{j}" for j in range(i, i + 30)), None) for i in range(1000)]
    equal = [(f"E{i:05d}", "A2", "Access  review", "was not done.") for i in range(10_000)]
    alone = [("S1", "A3", "Access review", "was not done."), ("S2", "A3", None, None)]
    df = spark.createDataFrame(chain + equal + alone,
                               "finding_id string, audit_id string, finding_title string, finding_description string")
    got = duplicates.duplicate_finding_clusters(df)
    sizes = {r.cluster_id: (r["count"], r.size) for r in
             got.groupBy("cluster_id").agg(F.count("*").alias("count"), F.max("cluster_size").alias("size")).collect()}
    assert sizes == {"C00000": (1000, 1000), "E00000": (10_000, 10_000)}


def test_connected_components_follow_chains(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("d", "e"), ("c", "f")], "a string, b string")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "f": "a", "d": "d", "e": "d"}


def test_connected_components_settle_on_a_long_shuffled_chain(spark):
    ids = list(range(1000))
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(3000, 3000), (None, 5)], "a long, b long")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in ids}, 3000: 3000}


def test_stratified_sample_is_exact_and_reproducible(spark):
    rows = [(f"X{i:05d}", "big" if i % 10 else "small") for i in range(5000)] + [("only", "single")]
    df = spark.createDataFrame(rows, "id string, s string")
    one = stratified_sample(df, "s", "id", 0.05, 7)
    two = stratified_sample(df, "s", "id", 0.05, 7)
    counts = {r.s: (r["count"], r.stratum_size) for r in one.groupBy("s", "stratum_size").count().collect()}
    assert counts == {"big": (225, 4500), "small": (25, 500), "single": (1, 1)}
    assert sorted(r.id for r in one.collect()) == sorted(r.id for r in two.collect())
    assert one.select("id").distinct().count() == one.count()


def test_neighbours_across_pieces_match_a_plain_window(spark):
    from pyspark.sql import Window
    from auditlake.operators.sequence import with_neighbours
    rng = random.Random(5)
    rows = [("hot", i, rng.choice(["a", None, "b"])) for i in range(3000)]
    rows += [(f"k{i % 7}", i, rng.choice(["c", None])) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, t long, v string")
    got = with_neighbours(df, "k", ["t"], F.floor(F.col("t") / 97), nxt={"n": "t"}, prev={"p": "v"},
                          prev_non_null={"l": "v"}, position="pos")
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", "v", F.lead("t").over(w).alias("n"), F.lag("v").over(w).alias("p"),
                     F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("l"),
                     F.row_number().over(w).cast("long").alias("pos"))
    assert sorted(got.select("k", "t", "v", "n", "p", "l", "pos").collect()) == sorted(want.collect())
