"""Scanning the raw extracts (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import LOADER_COLUMNS, SOURCE_SCHEMAS, SOURCE_TABLES


def table_path(root: str, name: str) -> str:
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract with its declared schema (no inference)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(root, name))


def scan_source(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one extract and project only the columns the loader needs.

    The projection reaches the Parquet scan, so unneeded columns (such as
    password hashes) are never read from storage.
    """
    cols = columns if columns is not None else LOADER_COLUMNS[name]
    return read_raw(spark, root, name).select(*cols)


def read_sources(spark: SparkSession, root: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """All extracts the loader uses, keyed by table name, with loader columns only."""
    return {name: scan_source(spark, root, name) for name in names}
