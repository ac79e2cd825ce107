"""CSV landing: values byte for byte, file-order row numbers, batches and
the ingest log. The extract rows are made up for the tests."""

import os
import random
from pathlib import Path

import pytest
from auditlake.schemas import RAW_COLUMNS, SOURCES
from auditlake.sources import KeyedTable, Lake, parquet_sink, source_row_number

ODD_VALUES = [
    ("F1", "a, b", 'say "hi"', "line one\nline two", "  padded  ", "no break ", ""),
    ("F2", None, "", "\tTab", "x", "y", None),
    ("F3", "a\r\nb", "\n\n", '"', '""\n"', "end\r", "é,\n"),
]


def write_csv(path, header, rows):
    def field(v):
        if v is None or v == "":
            return ""
        if any(ch in v for ch in ',"\n\r') or v != v.strip(" "):
            return '"' + v.replace('"', '""') + '"'
        return v
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(field(v) for v in r) + "\n")


@pytest.fixture()
def small_splits(spark):
    name = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(name)
    spark.conf.set(name, "4096")
    yield
    spark.conf.set(name, old)


def test_row_numbers_of_a_parquet_delivery(spark, workdir, small_splits):
    spark.range(1, 20001, numPartitions=3).toDF("n").write.parquet(f"{workdir}/rows")
    numbered, splits = source_row_number(spark.read.parquet(f"{workdir}/rows"))
    assert numbered.where("n <> _source_row_num").count() == 0
    assert sum(r.rows for r in splits.collect()) == numbered.count() == 20_000


def write_extracts(root, rows_per_table=3, with_newline=False):
    os.makedirs(root, exist_ok=True)
    for t in SOURCES:
        cols = RAW_COLUMNS[t]
        rows = [tuple(f"{c}-{i}" for c in cols) for i in range(rows_per_table)]
        if with_newline and t == "findings":
            rows.append(tuple("multi\nline, \"quoted\"" if c == "finding_description" else f"{c}-x" for c in cols))
        write_csv(f"{root}/{t}.csv", cols, rows)


def test_tables_are_read_by_name_and_lakes_keep_apart(spark, workdir):
    from auditlake.sources import Lake, materialize_table, table_scan
    for prefix, n in (("north_", 3), ("south_", 5)):
        lake = Lake(f"{workdir}/{prefix}", prefix)
        for rows in (1, n):
            materialize_table(spark.range(rows).toDF("n"), lake.table("gold", "numbers"), lake.gold("numbers"))
    assert [table_scan(spark, f"{p}gold_numbers").count() for p in ("north_", "south_")] == [3, 5]


def test_tables_are_written_well_compressed(spark, workdir):
    rows = spark.range(10).selectExpr("cast(id as string) k")
    parquet_sink(rows, f"{workdir}/plain")
    KeyedTable(f"{workdir}/keyed", "k").create(rows, 2)
    parts = [p.name for p in Path(workdir).rglob("part-*.parquet")]
    assert parts and all(".zstd." in p for p in parts)
