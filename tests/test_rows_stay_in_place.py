"""Steps over whole tables leave wide rows where they were read."""

import pytest
from pyspark.sql import functions as F

from auditlake.operators.key_filter import with_key_marks
from auditlake.plans.models import overdue_likelihood_model
from auditlake.plans.silver import silver_latest
from auditlake.schemas import RAW_COLUMNS
from auditlake.sources import KeyedTable, keyed_table, source_row_number
from auditlake.sources.files import list_names


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_small_tables(spark):
    """Tables count as too large to be copied to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_row_numbers_do_not_move_rows(spark, workdir, no_small_tables):
    spark.range(100).repartition(3).write.parquet(f"{workdir}/rows")
    numbered, _ = source_row_number(spark.read.parquet(f"{workdir}/rows"))
    assert "SortMergeJoin" not in plan(numbered)
    assert sorted(r._source_row_num for r in numbered.collect()) == list(range(1, 101))


def test_overdue_scores_come_from_features_joined_once(spark):
    days = "date'2026-01-01' + cast(id % 7 as int)"
    latest = spark.range(80).selectExpr(
        "concat('F', id) finding_id", "concat('A', id % 5) audit_id", "if(id % 4 = 0, 'Open', 'Closed') finding_status",
        "'High' finding_severity", "'Red' finding_rag_status", "date'2025-12-01' opened_date", "date'2026-01-04' due_date",
        f"if(id % 4 = 0, null, {days}) closed_date")
    audits = spark.range(5).selectExpr("concat('A', id) audit_id", "'IT' audit_type", "concat('E', id % 2) entity_id")
    entities = spark.range(2).selectExpr("concat('E', id) entity_id", "'Risk' business_unit", "'EMEA' region")
    scores, _ = overdue_likelihood_model(latest, audits, entities, "2026-01-02")
    assert "Join" not in plan(scores) and scores.count() == 20


def test_merge_leaves_other_rows_where_they_are_read(spark, workdir, no_small_tables, monkeypatch):
    monkeypatch.setattr(keyed_table, "MOST_FILES", 3)
    table = KeyedTable(f"{workdir}/numbers", "k")
    table.create(spark.range(50).selectExpr("id AS k", "0 AS v"), buckets=1)
    files = []
    for v in range(1, 5):
        table.merge(spark.range(v, v + 1).selectExpr("id AS k", f"{v} AS v"))
        files.append(len([n for n in list_names(spark, f"{table.path}/{table.files(spark)[0]}") if n.startswith("part-")]))
    # Changed rows get a file of their own, until there are too many of them.
    assert files[0] == 2 and max(files) <= 4 and 1 in files
    assert {r.k: r.v for r in table.read(spark).collect()} == {k: k if 1 <= k <= 4 else 0 for k in range(50)}


def test_marks_tell_keys_without_moving_rows(spark, no_small_tables):
    rows = spark.range(-500, 500).select((F.col("id") * 1_000_003).alias("k"))
    marked = with_key_marks(rows, F.col("k"), rows.where("k % 7 = 0"), "known")
    assert "SortMergeJoin" not in plan(marked)
    assert all(r.known == (r.k % 7 == 0) for r in marked.collect())


def test_only_findings_with_several_versions_are_sorted_out(spark, workdir):
    # Made-up findings: every tenth comes in three versions, the last of which has an older date.
    given = {"finding_id": "concat('F', id)", "audit_id": "'A'", "opened_date": "'2026-01-01'", "finding_title": "concat('v', v)",
             "updated_date": "if(v = 2, '2026-01-01', '2026-02-01')"}
    columns = [f"{given.get(c, 'cast(null as string)')} AS {c}" for c in RAW_COLUMNS["findings"]]
    bronze = (spark.range(100).selectExpr("id", "explode(sequence(0, if(id % 10 = 0, 2, 0))) v")
              .selectExpr(*columns, "'B' _batch_id", "'T' _load_timestamp", "id * 3 + v _source_row_num"))
    bronze.write.parquet(f"{workdir}/findings")
    latest = silver_latest(spark.read.parquet(f"{workdir}/findings"), "findings", "2026-12-31")
    assert "Union" in plan(latest)
    assert {r.finding_id: r.finding_title for r in latest.collect()} == {f"F{i}": "v1" if i % 10 == 0 else "v0" for i in range(100)}
    assert latest.count() == 100
