import pytest
from pyspark.sql import functions as F

from auditlake.plans import delivery
from auditlake.schemas import RAW_COLUMNS
from auditlake.sources import KeyedTable, Lake, materialize_table, stamp_lineage


def test_merge_rewrites_only_touched_buckets(spark, workdir):
    table = KeyedTable(f"{workdir}/numbers", "k")
    table.create(spark.range(100).selectExpr("id AS k", "id * 2 AS v", "DATE'2026-01-01' AS d"), buckets=20)
    before = table.files(spark)
    news = spark.createDataFrame([(3, 6, "2026-01-01"), (4, 0, "2026-02-01"), (5, 0, "2025-02-01"), (200, 1, None), (None, 1, None)],
                                 "k long, v long, d string").withColumn("d", F.to_date("d"))

    def newer(old, new):
        return new["d"] > old["d"]

    changed = {r.key: r for r in table.merge(news, newer).collect()}
    assert changed.keys() == {4, 200} and changed[4].old.v == 8 and changed[4].new.v == 0 and changed[200].old is None
    after = table.files(spark)
    assert 1 <= len([b for b in after if after[b] != before.get(b)]) <= 2
    rows = {r.k: r.v for r in table.read(spark).collect()}
    assert rows == {i: 2 * i for i in range(100)} | {4: 0, 200: 1}
    # The version before is still there, and nothing new comes of the same rows.
    assert table.read(spark, 0).count() == 100
    assert table.merge(news, newer).count() == 0 and table.files(spark) == after and table.version(spark) == 1


def test_stopped_merge_leaves_the_table(spark, workdir, monkeypatch):
    table = KeyedTable(f"{workdir}/numbers", "k")
    table.create(spark.range(10).selectExpr("id AS k", "0 AS v"), buckets=4)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(KeyedTable, "_publish", stop)
    with pytest.raises(KeyboardInterrupt):
        table.merge(spark.range(20).selectExpr("id AS k", "1 AS v"))
    monkeypatch.undo()
    assert table.read(spark).agg(F.count("v"), F.sum("v")).first()[:] == (10, 0)
    assert table.merge(spark.range(20).selectExpr("id AS k", "1 AS v")).count() == 20 and table.read(spark).count() == 20


def test_named_tables_change_over_whole(spark, workdir):
    lakes = [Lake(f"{workdir}/{n}") for n in ("a", "b")]
    for lake, rows in zip(lakes, (3, 5)):
        materialize_table(spark.range(rows), lake.table("gold", "n"), lake.gold("n"))
    reader = spark.newSession()
    held = reader.table(lakes[0].table("gold", "n"))
    materialize_table(spark.range(7).selectExpr("id", "'x' AS more"), lakes[0].table("gold", "n"), lakes[0].gold("n"))
    assert held.count() == 3
    assert [reader.table(lake.table("gold", "n")).count() for lake in lakes] == [7, 5]
    assert reader.table(lakes[0].table("gold", "n")).columns == ["id", "more"]


def bronze(spark, table, rows):
    """Made-up bronze rows from dicts; columns left out are NULL."""
    columns = RAW_COLUMNS[table]
    data = [tuple(r.get(c) for c in columns) + (i + 1,) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, ", ".join(f"{c} string" for c in columns) + ", _source_row_num long")
    return stamp_lineage(df, table, "B", "2026-12-31T00:00:00")


def tables(spark, rows):
    return {t: bronze(spark, t, rows.get(t, [])) for t in RAW_COLUMNS}


def finding(i, audit, **more):
    return {"finding_id": i, "audit_id": audit, "finding_status": "Open", "opened_date": "2026-01-01", "updated_date": "2026-01-01"} | more


OLD = {
    "auditable_entities": [{"entity_id": e, "entity_name": e, "updated_date": "2026-01-01"} for e in ("E1", "E2", "E3", "E4", "E5")],
    "audits": [{"audit_id": f"A{i}", "entity_id": f"E{i}", "updated_date": "2026-01-01"} for i in range(1, 6)],
    "findings": [finding("F1", "A1"), finding("F2", "A2"), finding("F3", "A3"), finding("F5", "A5", updated_date="2026-12-01")],
    "audit_risks": [{"audit_risk_id": f"R{i}", "audit_id": f"A{i}", "risk_id": "X", "risk_score": "4.00",
                     "assessment_date": "2026-12-01", "updated_date": "2026-01-01"} for i in range(1, 6)],
    "finding_risks": [{"finding_risk_id": "S2", "finding_id": "F2", "risk_id": "Y", "risk_score": "9", "assessment_date": "2026-12-01"}],
}
# F1 moves from the audit of E1 to that of E2, F3's risk is new, F5 comes older
# than it is, E6 is new; E4 has no change.
NEW = {
    "auditable_entities": [{"entity_id": "E6", "updated_date": "2026-12-31"}],
    "findings": [finding("F1", "A2", updated_date="2026-12-31"), finding("F5", "A4", updated_date="2026-11-01")],
    "finding_risks": [{"finding_risk_id": "S3", "finding_id": "F3", "risk_id": "Z", "risk_score": "8.5", "assessment_date": "2026-12-30"}],
}


def test_delivery_touches_only_its_entities(spark, workdir):
    lake, whole = Lake(f"{workdir}/daily"), Lake(f"{workdir}/whole")
    delivery.first_load(tables(spark, OLD), lake, "2026-12-31", buckets=16)
    files = delivery.risk_table(lake).files(spark)
    got = {r.entity_id: r for r in delivery.take_in(tables(spark, NEW), lake, "2026-12-31").collect()}
    assert {e: r.change for e, r in got.items()} == {"E1": "changed", "E2": "changed", "E3": "changed", "E4": "same", "E5": "same", "E6": "new"}
    assert (got["E1"].open_before, got["E1"].open_after, got["E2"].open_after) == (1, 0, 2)
    assert (got["E3"].avg_before, got["E3"].avg_after, got["E3"].high_after) == (4.0, 6.25, 1)
    assert got["E6"].avg_before is None and got["E6"].open_before is None and got["E6"].open_after == 0
    after = delivery.risk_table(lake).files(spark)
    assert [b for b in files if after[b] == files[b]]
    # The same as building from all rows at once, and again nothing changes.
    delivery.first_load(tables(spark, {t: OLD.get(t, []) + NEW.get(t, []) for t in RAW_COLUMNS}), whole, "2026-12-31", buckets=1)
    for table in (delivery.risk_table, *[lambda at, t=t: delivery.current_table(at, t) for t in RAW_COLUMNS]):
        assert sorted(map(str, table(lake).read(spark).collect())) == sorted(map(str, table(whole).read(spark).collect()))
    again = delivery.take_in(tables(spark, NEW), lake, "2026-12-31")
    assert {r.change for r in again.collect()} == {"same"} and delivery.risk_table(lake).files(spark) == after
    # Another reporting date concerns every entity.
    moved = delivery.take_in(tables(spark, {}), lake, "2027-06-30")
    assert {r.avg_after for r in moved.collect()} == {None}
