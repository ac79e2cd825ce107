"""Incoming batches and feed files, and copies with pseudonyms. All names,
rows and broken records are made up for the tests."""

import hashlib
import hmac
import os

import pytest

from auditlake.plans import pipeline
from auditlake.plans.pseudonyms import pseudonymised_lake
from auditlake.schemas import RAW_COLUMNS, SOURCES
from auditlake.sources import Lake
from auditlake.streaming import feed_landing, feed_landing_status, read_feed_rejects, read_landed_feed, run_change_feed_landing
from tests.fixture_rows import AS_OF, TABLES
from tests.test_bronze import write_csv


def write_batch(root, change=lambda table, columns, rows: (columns, rows)):
    os.makedirs(root)
    for t in SOURCES:
        write_csv(f"{root}/{t}.csv", *change(t, list(RAW_COLUMNS[t]), TABLES[t]))
    return root


def lake_files(lake):
    return {os.path.join(d, f) for d, _, files in os.walk(lake.root) for f in files if "gate_log" not in d}


def lake_values(spark, lake):
    """Silver and gold values without lineage, by table."""
    out = {}
    for name in pipeline.published_tables(lake).values():
        table = spark.table(name)
        kept = sorted(c for c in table.columns if not c.startswith("_"))
        out[name] = sorted(map(repr, table.select(*kept).collect()))
    return out


COLUMNS = feed_landing.FEED_COLUMNS


def change(number, owner="o"):
    return [str(number), "UPDATE", "2026-01-01 00:00:00", "2026-01-01 00:00:00", f"F{number}", *[None] * 6, owner]


def feed_file(folder, name, rows, columns=COLUMNS, broken=()):
    os.makedirs(folder, exist_ok=True)
    write_csv(f"{folder}/.{name}", columns, rows)
    with open(f"{folder}/.{name}", "a", encoding="utf-8") as f:
        f.writelines(f"{line}\n" for line in broken)
    os.rename(f"{folder}/.{name}", f"{folder}/{name}")


def landed(spark, lake):
    return sorted((r._source_file, r._source_row_num, r.change_id, r.finding_id, r.owner) for r in read_landed_feed(spark, lake).collect())


def test_feed_files_land_once_whatever_happens(spark, workdir, monkeypatch):
    lake, inbox = Lake(f"{workdir}/lake"), f"{workdir}/inbox"

    def run():
        run_change_feed_landing(spark, f"{inbox}/*", lake, f"{workdir}/checkpoint", files_per_trigger=2)

    odd = 'a, "b",,,,,,,,,,,,\nc'
    feed_file(f"{inbox}/1", "day1.csv", [change(1), change(2, odd), change(2, odd)], broken=['9,"x,,,,,,,,,,,,,,,"'])
    feed_file(f"{inbox}/1", "day2.csv", [list(reversed(change(3)))], columns=list(reversed(COLUMNS)))
    feed_file(f"{inbox}/1", "day3.csv", [])

    def stop(*_):
        raise RuntimeError("stopped before the log was written")

    with monkeypatch.context() as m:
        m.setattr(feed_landing, "append_rows", stop)
        with pytest.raises(Exception, match="stopped before"):
            run()
    run()
    want = [("day1", 1, "1", "F1", "o"), ("day1", 2, "2", "F2", odd), ("day1", 3, "2", "F2", odd), ("day2", 1, "3", "F3", "o")]
    assert landed(spark, lake) == want
    feed_file(f"{inbox}/2", "day1.csv", [change(7)])
    feed_file(f"{inbox}/2", "day4.csv", [change(4)])
    run()
    assert landed(spark, lake) == [*want, ("day4", 1, "4", "F4", "o")]
    assert [(r.record, r._source_file, r._source_row_num) for r in read_feed_rejects(spark, lake).collect()] == [
        ('9,"x,,,,,,,,,,,,,,,"', "day1", 4)]
    assert sorted(map(tuple, feed_landing_status(spark, lake).collect())) == [
        ("day1", 4, 3, 1), ("day2", 1, 1, 0), ("day3", 0, 0, 0), ("day4", 1, 1, 0)]


@pytest.mark.parametrize("secret", ["a secret", "long " * 40])
def test_pseudonyms_are_keyed_hashes_in_every_table(spark, workdir, secret):
    tables = {
        "auditable_entities": spark.createDataFrame([("E1", " Ann Å "), ("E2", None), ("E3", " ")], "entity_id string, owner string"),
        "auditors": spark.createDataFrame([("U1", "Ann Å", "ann å", "a@example.invalid")] * 2,
                                          "auditor_id string, auditor_name string, manager string, email string"),
        "findings": spark.createDataFrame([("F1", "Ann Å ")], "finding_id string, owner string"),
        "finding_updates": spark.createDataFrame([(1, "\t")], "change_id bigint, owner string"),
        "audits": spark.createDataFrame([("A1",)], "audit_id string"),
    }

    def hidden(name):
        return hmac.new(secret.encode(), name.encode(), hashlib.sha256).hexdigest()

    found = pseudonymised_lake(tables, f"{workdir}/copies", f"{workdir}/people", secret)
    assert sorted(map(tuple, found.collect())) == [
        ("\t", hidden("\t"), 0, 0, 0, 0, 1), ("Ann Å", hidden("Ann Å"), 1, 2, 0, 1, 0), ("ann å", hidden("ann å"), 0, 0, 2, 0, 0)]

    def copy(table):
        return sorted((tuple(r) for r in spark.read.parquet(f"{workdir}/copies/{table}.parquet").collect()), key=str)

    assert copy("auditable_entities") == [("E1", hidden("Ann Å")), ("E2", None), ("E3", " ")]
    assert copy("auditors") == [("U1", hidden("Ann Å"), hidden("ann å"), None)] * 2
    assert copy("findings") == [("F1", hidden("Ann Å"))] and copy("audits") == [("A1",)]


def test_the_list_of_people_stays_outside_the_copies(spark, workdir):
    with pytest.raises(ValueError):
        pseudonymised_lake({}, f"{workdir}/copies", f"{workdir}/copies/people", "s")
