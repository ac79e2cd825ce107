"""Folder layout of a lake: raw extracts, bronze, silver and gold tables."""

from __future__ import annotations

import uuid
import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def raw_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the raw extract table ``name`` kept as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in
    ``spark.checkpoint.dir``; also made the checkpoint folder of the
    context, so ``DataFrame.checkpoint`` writes there."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_root(spark: SparkSession) -> str:
    """A fresh folder for this run's intermediate tables, under the shared
    checkpoint folder."""
    return f"{checkpoint_root(spark)}/auditlake-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Lake:
    """Paths and table names of the layers of one lake rooted at ``root``.
    ``prefix`` keeps the names of several lakes in one catalog apart; by
    default it comes from ``root``, so that no two lakes share a name."""

    root: str
    prefix: str = ""

    def table(self, layer: str, name: str) -> str:
        return f"{self.prefix or f'lake_{zlib.crc32(self.root.encode()):08x}_'}{layer}_{name}"

    def raw(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def bronze(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    @property
    def ingest_log(self) -> str:
        return f"{self.root}/bronze/ingest_log"

    @property
    def gate_log(self) -> str:
        return f"{self.root}/bronze/gate_log"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def silver(self, name: str) -> str:
        return f"{self.root}/silver/{name}"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"
