"""Merging an audits extract into the audits table, on small rows built
here: newer rows win, the extract wins on equal dates, and merging the same
extract again changes nothing."""

import datetime as dt

from auditlake.plans.history import MERGED_AUDIT_COLUMNS, latest_audits, merge_audits
from auditlake.sources import KeyedTable

SCHEMA = ("audit_id string, entity_id string, audit_status string, audit_rating string, "
          "actual_end_date date, lead_auditor_id string, updated_date date")
D = dt.date


def test_merge_keeps_latest_and_is_idempotent(spark, workdir):
    existing = spark.createDataFrame([
        ("A-1", "E-1", "In Progress", None, None, "U-1", D(2026, 5, 1)),
        ("A-2", "E-1", "Completed", "Satisfactory", D(2026, 4, 1), "U-1", D(2026, 6, 1)),
        ("A-3", "E-2", "Planned", None, None, None, D(2026, 7, 1)),
        ("A-4", "E-3", "Completed", "Unsatisfactory", D(2026, 3, 1), "U-2", D(2026, 9, 1)),
    ], SCHEMA)
    extract = spark.createDataFrame([
        ("A-1", "E-1", "Completed", "Needs Improvement", D(2026, 8, 1), "U-1", D(2026, 8, 2)),
        ("A-2", "E-1", "Completed", "Needs Improvement", D(2026, 4, 1), "U-1", D(2026, 6, 1)),
        ("A-4", "E-3", "In Progress", None, None, "U-2", D(2026, 8, 1)),
        ("A-5", "E-4", "Planned", None, None, "U-3", D(2026, 10, 1)),
        ("A-5", "E-4", "Planned", None, None, "U-3", D(2026, 10, 1)),
    ], SCHEMA)
    table = KeyedTable(f"{workdir}/audits", "audit_id")
    table.create(latest_audits(existing), buckets=4)
    assert merge_audits(table, extract).count() == 3
    once = table.read(spark)
    assert once.columns == MERGED_AUDIT_COLUMNS
    got = {r.audit_id: tuple(r) for r in once.collect()}
    assert len(got) == once.count() == 5
    assert got["A-1"][2:4] == ("Completed", "Needs Improvement")
    assert got["A-2"][3] == "Needs Improvement"
    assert got["A-3"][2] == "Planned"
    assert got["A-4"][2] == "Completed"
    assert got["A-5"][5] == "U-3"
    files = table.files(spark)
    assert merge_audits(table, extract).count() == 0 and table.files(spark) == files
