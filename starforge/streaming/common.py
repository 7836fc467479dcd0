"""Shared plumbing of the streaming loads: an idempotent micro-batch sink over a warehouse folder.

Each micro-batch writes new versions of the tables it changes under its own
run id and commits them with one catalog file.  A batch id that is already
committed is skipped, so a micro-batch replayed after a restart (Spark
re-runs the last uncommitted batch) changes nothing.  Spark's own stream
checkpoint records which input files each batch consumed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import SOURCE_SCHEMAS
from ..sources.sinks import Warehouse


def committed_batches(wh: Warehouse) -> set[int]:
    cat = wh.catalog()
    if cat is None:
        return set()
    return {int(r["run_id"]) for r in cat.select("run_id").distinct().collect()}


def run_stream(spark: SparkSession, source_path: str, table: str, wh: Warehouse,
               apply: Callable[[DataFrame, int, dict[str, str]], dict[str, str]],
               files_per_batch: int | None = None) -> None:
    """Stream the Parquet rows under ``source_path`` through ``apply`` until none are left.

    ``apply(batch, run_id, current_paths)`` returns the table folders the
    micro-batch wrote; they are committed together.  Progress lives in the
    warehouse folder's ``_stream_checkpoint``.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_path)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isFile():
        # A single-file table: watch its folder, restricted to that file name.
        stream = reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    else:
        stream = reader.parquet(source_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        run_id = batch_id + 1
        if run_id in committed_batches(wh):
            return
        written = apply(batch, run_id, wh.current_paths())
        wh.commit(run_id, written)

    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{wh.path}/_stream_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def append_rejects(wh: Warehouse, rejects: DataFrame, run_id: int) -> None:
    wh.append(rejects.select(F.lit(run_id).cast("long").alias("run_id"), "source_table", "source_id", "rule_name",
                             "reason", F.current_timestamp().alias("rejected_at")), "rejects")


def materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a static input once, so every micro-batch reads it instead of recomputing it."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
