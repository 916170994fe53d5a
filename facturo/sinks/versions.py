"""Stored tables that change as a whole: every change is a new version, and one marker says which is current.

A version's rows are written to a folder of their own first.  The marker that makes it
current is an empty file, created in one step, so a run that stops at any point leaves
either the old version or the new one.  Earlier versions stay readable.  One job writes a
table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class VersionedTable:
    """A table under ``root``, on any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _files(self):
        return self._path("").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[str]:
        """Names of all versions that were current once, the current one last."""
        markers = self._path("_versions")
        files = self._files()
        return sorted(s.getPath().getName() for s in files.listStatus(markers)) if files.exists(markers) else []

    def read(self, schema: StructType) -> DataFrame:
        """The rows of the current version; none if nothing was stored yet."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{versions[-1]}")

    def replace(self, rows: DataFrame) -> str:
        """Make ``rows`` the current version; they may be computed from the version they replace."""
        versions = self.versions()
        name = f"{int(versions[-1].split('-')[0]) + 1 if versions else 0:08d}-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(f"{self.root}/{name}")
        self._files().createNewFile(self._path(f"_versions/{name}"))
        return name
