"""Intermediate tables of one run, in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.session import new_run_folder


class RunTables:
    """Writes tables of one run to a folder of its own and reads them back.

    A written table cuts the lineage: a lost executor costs a read, not a recomputation.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.path = new_run_folder(spark, purpose)
        self._count = 0
        self._paths: dict[int, str] = {}

    def keep(self, df: DataFrame, codec: str = "zstd") -> DataFrame:
        self._count += 1
        path = f"{self.path}/{self._count}"
        df.write.option("compression", codec).parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(out)] = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this object wrote and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
