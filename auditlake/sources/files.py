"""CSV sink, Parquet scan and sink, and named tables.

CSV options keep values byte for byte: quotes are doubled inside quoted
fields, padding is not trimmed, and an empty field reads back as NULL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Reader and writer options for extract files: header row, comma separated,
# double-quote quoting with doubled quotes, no whitespace trimming, empty
# fields as NULL.
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
}


# Writer options for tables. Text takes about two thirds of the room that
# Spark's default compression needs.
TABLE_OPTIONS: dict[str, str] = {"compression": "zstd"}

# Rows in a compressed CSV file at most, since one task reads such a file whole.
PACKED_ROWS = 500_000


def csv_sink(df: DataFrame, path: str, packed: bool = False) -> None:
    """Write ``df`` as a CSV extract folder with a header, replacing it;
    ``packed`` compresses it."""
    options = CSV_OPTIONS | ({"compression": "gzip", "maxRecordsPerFile": str(PACKED_ROWS)} if packed else {})
    df.write.mode("overwrite").options(**options).csv(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table folder or file."""
    return spark.read.parquet(path)


def parquet_sink(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").options(**TABLE_OPTIONS).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``, creating it on first use."""
    df.write.mode("append").parquet(path)


def materialize_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Rebuild a named table in full and return it read back.

    The rows go to a new folder under ``path``. Only when they are written
    does ``name`` change over to them, in one step of the catalog, so a reader
    of the name always finds the old or the new table whole. With a shared
    metastore it can be read by name from other applications too. Earlier
    folders stay for readers that still use them.
    """
    spark = df.sparkSession
    folder = f"{path}/{uuid.uuid4().hex}"
    parquet_sink(df, folder)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{folder}`")
    return spark.read.parquet(folder)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a materialised table by name."""
    return spark.table(name)


def _located(spark: SparkSession, path: str) -> tuple:
    """A path as the file system's own object, and that file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    p, fs = _located(spark, path)
    return fs.exists(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder."""
    p, fs = _located(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str:
    """Content of one small text file."""
    return spark.read.text(path, wholetext=True).first()[0]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file that appears with all its content at once.
    An existing file is an error."""
    p, fs = _located(spark, path)
    part, _ = _located(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(part)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(p) or not fs.rename(part, p):
        raise FileExistsError(path)
