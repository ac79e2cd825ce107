"""Tables with one row per key that take in changes in place.

Rows lie in buckets by a hash of their key. A merge writes only the buckets
that a change falls into, each to a new folder, and then one small list of files
that makes up the new version. Until that list is in place readers see the
version before, so a merge that stops midway leaves the table as it was; the
files of other buckets stay where they are. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from auditlake.sources.files import TABLE_OPTIONS, list_names, path_exists, read_text, write_text
from auditlake.sources.lake import checkpoint_root

# Rows in a bucket of a new table, and buckets at least.
BUCKET_ROWS = 1_000_000
LEAST_BUCKETS = 16

BUCKET = "__bucket"

# Keys at most that every task gets a copy of, so that the table need not be
# sorted to find their rows.
COPIED_KEYS = 2_000_000

# Files in a bucket, on average, from which on a merge puts them together.
MOST_FILES = 8


@dataclass(frozen=True)
class KeyedTable:
    """The table kept under ``path`` with one row per non-NULL ``key``."""

    path: str
    key: str

    def create(self, rows: DataFrame, buckets: int | None = None) -> None:
        """Start the table, or start it afresh, with ``rows`` (one per key).
        Without ``buckets`` their number follows that of the rows."""
        buckets = buckets or max(LEAST_BUCKETS, math.ceil(rows.count() / BUCKET_ROWS))
        files = self._write(self._dealt(rows, buckets), buckets)
        self._publish(rows.sparkSession, {"buckets": buckets, "schema": rows.schema.jsonValue(), "files": files})

    def read(self, spark: SparkSession, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The table, of the latest or a given version, whole or some buckets."""
        state = self._state(spark, version)
        schema = StructType.fromJson(state["schema"])
        files = [f"{self.path}/{f}" for b, f in state["files"].items() if buckets is None or int(b) in buckets]
        return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)

    def version(self, spark: SparkSession) -> int | None:
        """Number of the latest version; None before the table is created."""
        names = list_names(spark, f"{self.path}/versions") if path_exists(spark, f"{self.path}/versions") else []
        return max([int(n.removesuffix(".json")) for n in names if n.endswith(".json")], default=None)

    def files(self, spark: SparkSession) -> dict[int, str]:
        """Folder of every bucket that has rows, within the table's own."""
        return {int(b): f for b, f in self._state(spark)["files"].items()}

    def merge(self, rows: DataFrame, wins: Callable[[Column, Column], Column] | None = None) -> DataFrame:
        """Take in ``rows`` (one per key): insert new keys and replace the row
        of a known key if it differs and ``wins(old, new)`` holds for the two
        structs of columns. A NULL condition does not hold.

        Returns what changed: ``key``, ``old`` (NULL where it is new) and
        ``new``. Merging the same rows again changes nothing and writes no
        file. Rows with a NULL key are ignored.
        """
        spark = rows.sparkSession
        checkpoint_root(spark)
        state = self._state(spark)
        schema = StructType.fromJson(state["schema"])
        names = schema.names
        kept = rows.where(F.col(self.key).isNotNull()).select(
            F.col(self.key).alias("key"),
            F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]).alias("new")).checkpoint()
        before = self.read(spark)
        if kept.count() <= COPIED_KEYS:
            before = before.join(F.broadcast(kept.select(F.col("key").alias(self.key))), self.key, "left_semi")
        before = before.select(F.col(self.key).alias("key"), F.struct(*names).alias("old"))
        replaced = ~F.col("old").eqNullSafe(F.col("new")) & (F.lit(True) if wins is None else wins(F.col("old"), F.col("new")))
        changed = (kept.join(before, "key", "left").where(F.col("old").isNull() | replaced)
                   .select("key", "old", "new").checkpoint())
        bucket = _bucket("key", state["buckets"])
        touched = {r[0]: r[1] for r in changed.groupBy(bucket).count().collect()}
        if touched:
            files = self._write(self._merged(changed, touched, state["buckets"]), state["buckets"])
            self._publish(spark, state | {"files": state["files"] | files})
        return changed

    def _merged(self, changed: DataFrame, touched: dict[int, int], buckets: int) -> DataFrame:
        """All rows of the touched buckets after a change, dealt for writing.
        Where few rows change, the others are not dealt anew: the tasks that
        read them write them, next to a file of changed rows in each bucket."""
        old = self.read(changed.sparkSession, buckets=list(touched))
        gone, new = changed.select(F.col("key").alias(self.key)), changed.select("new.*")
        if sum(touched.values()) > COPIED_KEYS:
            return self._dealt(old.join(gone, self.key, "left_anti").select(*new.columns).unionByName(new), buckets)
        stay = old.join(F.broadcast(gone), self.key, "left_anti").select(*new.columns)
        if len(old.inputFiles()) >= MOST_FILES * len(touched):
            return self._dealt(stay.unionByName(new), buckets)
        return stay.unionByName(self._dealt(new, buckets))

    def _dealt(self, rows: DataFrame, buckets: int) -> DataFrame:
        """Rows with each bucket in one task: Spark deals them by the same hash."""
        return rows.repartition(buckets, self.key)

    def _write(self, rows: DataFrame, buckets: int) -> dict[str, str]:
        """Write dealt rows to a folder per bucket; returns the folder of each."""
        folder = f"data/{uuid.uuid4().hex}"
        (rows.withColumn(BUCKET, _bucket(self.key, buckets))
         .write.options(**TABLE_OPTIONS).partitionBy(BUCKET).parquet(f"{self.path}/{folder}"))
        names = [n for n in list_names(rows.sparkSession, f"{self.path}/{folder}") if n.startswith(f"{BUCKET}=")]
        return {n.partition("=")[2]: f"{folder}/{n}" for n in names}

    def _state(self, spark: SparkSession, version: int | None = None) -> dict:
        version = self.version(spark) if version is None else version
        if version is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return json.loads(read_text(spark, self._list(version)))

    def _publish(self, spark: SparkSession, state: dict) -> None:
        """Put the next version's list of files in place at once."""
        latest = self.version(spark)
        write_text(spark, self._list(0 if latest is None else latest + 1), json.dumps(state))

    def _list(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}.json"


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(buckets))
