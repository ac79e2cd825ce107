"""Scans, sinks and lineage for extract files and lake tables."""

from auditlake.sources.files import (
    CSV_OPTIONS, csv_sink, parquet_scan, parquet_sink, materialize_table, table_scan,
    append_rows, path_exists,
)
from auditlake.sources.concurrent import run_concurrently
from auditlake.sources.keyed_table import KeyedTable
from auditlake.sources.lineage import stamp_lineage, source_row_number
from auditlake.sources.lake import Lake, checkpoint_root, raw_table, scratch_root

__all__ = [
    "CSV_OPTIONS", "csv_sink", "parquet_scan", "parquet_sink", "materialize_table",
    "table_scan", "append_rows", "path_exists", "stamp_lineage",
    "source_row_number", "run_concurrently", "KeyedTable", "Lake", "checkpoint_root", "raw_table", "scratch_root",
]
