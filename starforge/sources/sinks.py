"""The warehouse folder: versioned table writes, a commit catalog and append-only logs.

Parquet cannot be updated in place, so every write of a table goes to a new
folder ``tables/<table>/run-<id>``; a path that a job is reading is never
overwritten.  A run makes its tables visible by appending one small catalog
file naming the new folders, which is the single commit point of a load.
A catalog entry covers a whole table (part ``''``) or one partition of it
(such as ``month=202501``), so a run can replace only the partitions it
touched.  Readers take, per table and part, the folder of the latest
committed run; an empty path marks a partition that became empty.
Logs (runs, rejects, metrics, manifest) are append-only tables partitioned
by run id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows loaded and rejected together are written in one job, so files of loaded rows have this column too, always empty.
REJECT = "_reject"
CATALOG_DDL = "run_id long, table_name string, part string, path string"


class Warehouse:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # ------------------------------------------------------------------ tables
    def table_path(self, table: str, run_id: int) -> str:
        return f"{self.path}/tables/{table}/run-{run_id}"

    def write(self, df: DataFrame, table: str, run_id: int, partition_by: Sequence[str] = ()) -> str:
        """Write a new version of ``table`` for this run and return its folder."""
        path = self.table_path(table, run_id)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def commit(self, run_id: int, paths: dict[str, str | dict[str, str]]) -> None:
        """Make the run's table versions visible: one catalog file per run.

        ``paths`` maps a table to its new folder, or to {part: folder} for
        the partitions this run replaced.
        """
        rows = []
        for t, p in sorted(paths.items()):
            parts = p if isinstance(p, dict) else {"": p}
            rows += [(run_id, t, part, path) for part, path in sorted(parts.items())]
        self.spark.createDataFrame(rows, CATALOG_DDL).coalesce(1).write.mode("append").parquet(
            f"{self.path}/_catalog")

    def catalog(self) -> DataFrame | None:
        return self._read(f"{self.path}/_catalog")

    def current_paths(self) -> dict[str, dict[str, str]]:
        """table -> {part: folder} of the latest committed versions (one row per table partition)."""
        cat = self.catalog()
        if cat is None:
            return {}
        latest = cat.groupBy("table_name", "part").agg(F.max_by("path", "run_id").alias("path"))
        out: dict[str, dict[str, str]] = {}
        for r in latest.collect():
            out.setdefault(r["table_name"], {})[r["part"]] = r["path"]
        return out

    def read(self, table: str, paths: dict[str, dict[str, str]] | None = None,
             parts: list[str] | None = None) -> DataFrame | None:
        """The committed table, or only the given parts of it; None if it was never written."""
        paths = self.current_paths() if paths is None else paths
        entries = paths.get(table)
        if entries is None:
            return None
        folders = [p for part, p in sorted(entries.items()) if p and (parts is None or part in parts)]
        if not folders:
            return None
        return self.spark.read.parquet(*folders).drop(REJECT)

    def list_parts(self, path: str) -> list[str]:
        """Names of the partition folders (``name=value``) directly below ``path``."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(st.getPath().getName() for st in fs.listStatus(hpath)
                      if st.isDirectory() and "=" in st.getPath().getName())

    def exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)

    # ------------------------------------------------------------------ logs
    def append(self, df: DataFrame, log: str) -> None:
        df.write.mode("append").partitionBy("run_id").parquet(f"{self.path}/_{log}")

    def log(self, log: str) -> DataFrame | None:
        return self._read(f"{self.path}/_{log}")

    def _read(self, path: str) -> DataFrame | None:
        return self.spark.read.parquet(path) if self.exists(path) else None
