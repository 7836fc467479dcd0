"""Jobs that run whole load cycles into a fresh warehouse below the shared folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import number_rows
from ..operators.quality import union_all
from ..session import new_run_folder
from ..sources.tables import read_sources, scan_source
from .cycle import CAPPED, TABLE_KEYS, WAREHOUSE_TABLES, Cycle, CycleOptions

DEFAULT_CAP = 5000


def new_cycle(spark: SparkSession, root: str) -> Cycle:
    return Cycle(spark, new_run_folder(spark, "warehouse"), root)


def _rows(spark: SparkSession, rows, ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def full_load_cycle(spark: SparkSession, root: str) -> DataFrame:
    """First full cycle into an empty warehouse: rows of every table written."""
    res = new_cycle(spark, root).run()
    return _rows(spark, [(t, res.table_rows[t]) for t in WAREHOUSE_TABLES], "table_name string, rows long")


def write_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows inserted, updated and unchanged per table by the first full cycle."""
    res = new_cycle(spark, root).run()
    return _rows(spark, [(t, *res.outcomes[t]) for t in WAREHOUSE_TABLES],
                 "table_name string, inserted long, updated long, unchanged long")


def replay_idempotence(spark: SparkSession, root: str) -> DataFrame:
    """The same full cycle run twice: the second inserts and updates nothing."""
    cycle = new_cycle(spark, root)
    cycle.run()
    res = cycle.run(CycleOptions(use_state=False))
    return _rows(spark, [(t, *res.outcomes[t]) for t in WAREHOUSE_TABLES],
                 "table_name string, inserted long, updated long, unchanged long")


def table_key_counts(cycle: Cycle) -> DataFrame:
    """Rows and distinct natural keys of every committed warehouse table."""
    paths = cycle.wh.current_paths()
    parts = []
    for t in WAREHOUSE_TABLES:
        df = cycle.wh.read(t, paths)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_distinct(*[F.col(k) for k in TABLE_KEYS[t]]).alias("distinct_keys"))
                     .select(F.lit(t).alias("table_name"), "rows", "distinct_keys"))
    return union_all(parts)


def restart_after_failure(spark: SparkSession, root: str) -> DataFrame:
    """A cycle stopped after its warehouse commit but before saving state, then run again."""
    cycle = new_cycle(spark, root)
    cycle.run(CycleOptions(stop_before_state=True))
    cycle.run()
    return table_key_counts(cycle)


def stage_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows in, out and rejected, seconds and throughput per stage and table of one full cycle."""
    cycle = new_cycle(spark, root)
    cycle.run()
    return cycle.wh.log("metrics").select("stage", "table_name", "rows_in", "rows_out", "rows_rejected", "seconds",
                                          "throughput")


def reject_log(spark: SparkSession, root: str) -> DataFrame:
    """Every reject logged by one full cycle, with its run id."""
    cycle = new_cycle(spark, root)
    cycle.run()
    return cycle.wh.log("rejects").select("run_id", "source_table", "source_id", "rule_name", "reason")


def advance_state(spark: SparkSession, root: str) -> DataFrame:
    """The state saved by one successful full cycle."""
    cycle = new_cycle(spark, root)
    cycle.run()
    return cycle.state()


def capped_backlog_drain(spark: SparkSession, root: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Runs needed to drain each capped table's backlog at ``cap`` new ids per run.

    Each distinct id is numbered in id order (a distributed ranking); the
    run that takes it is ceil(rank / cap), so the count of runs is the
    highest such run.
    """
    parts = []
    for t in CAPPED:
        ids = scan_source(spark, root, t, ["id"]).distinct()
        ranked = number_rows(ids, ["id"], "_rank", 1)
        parts.append(ranked.agg(
            F.count(F.lit(1)).alias("ids_read"),
            F.coalesce(F.max(F.ceil(F.col("_rank") / F.lit(cap))), F.lit(0)).cast("long").alias("runs"),
        ).select(F.lit(t).alias("table_name"), "ids_read", "runs"))
    return union_all(parts)


def incremental_cycle(spark: SparkSession, root: str) -> DataFrame:
    """A full first load, then a steady-state cycle that reads only what is new, changed or still open.

    Output per warehouse table: rows offered, inserted, updated and unchanged in the second cycle,
    and the table's rows after it.
    """
    cycle = new_cycle(spark, root)
    cycle.run()
    res = cycle.run()
    return _rows(spark, [(t, res.offered[t], *res.outcomes[t], res.table_rows[t]) for t in WAREHOUSE_TABLES],
                 "table_name string, offered long, inserted long, updated long, unchanged long, rows long")


def next_day_cycle(spark: SparkSession, root: str, day: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """What a cycle on a new day does to each table when the source is as it was: it adds the day's stock."""
    cycle = new_cycle(spark, root)
    before = cycle.run().table_rows
    after = cycle.run(CycleOptions(run_date=day))
    return _rows(spark, [(t, after.outcomes[t][0], after.outcomes[t][1], before[t] - after.outcomes[t][1])
                         for t in WAREHOUSE_TABLES], "table_name string, inserted long, updated long, unchanged long")


class InterruptedCycle(Cycle):
    """A cycle whose load ends with the given error, to show what the run log keeps of it."""

    error: BaseException

    def _load(self, *args):
        raise self.error


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """The run log after a run that stopped dead, one that failed, a full load and one that has just started."""
    cycle = new_cycle(spark, root)
    broken = InterruptedCycle(spark, cycle.wh.path, root)
    for error in (KeyboardInterrupt(), RuntimeError("the load was interrupted")):
        broken.error = error
        try:
            broken.run(CycleOptions(trigger="Cron"))
        except type(error):
            pass
    cycle.run(CycleOptions(trigger="Manual"))
    cycle.start("Cron")
    return cycle.history()


def opened_versions(cycle: Cycle, day: dt.date) -> DataFrame:
    """Product versions that began on ``day`` after another one, with the start of that one and their number of tags."""
    paths = cycle.wh.current_paths()
    versions = cycle.wh.read("dim_product", paths)
    closed = versions.filter(F.col("effective_to") == F.lit(day - dt.timedelta(days=1))).select("product_id", F.col("effective_from").alias("closed_from"))
    tags = cycle.wh.read("bridge_product_tag", paths).filter(F.col("version_from") == F.lit(day)).groupBy("product_id").agg(F.count("tag_id").alias("tags"))
    return versions.filter(F.col("effective_from") == F.lit(day)).join(closed, "product_id").join(tags, "product_id", "left").select(
        "product_id", "closed_from", "effective_from", "category_level1", "category_level2", "category_level3", F.coalesce("tags", F.lit(0)).alias("tags"))


FACT_STATUSES = {"fact_sales": "order_status", "fact_payment": "payment_status", "fact_shipment": "shipment_status", "fact_return": "return_status"}


def rows_by_status(cycle: Cycle) -> DataFrame:
    """Rows per status in every fact that has one."""
    paths = cycle.wh.current_paths()
    return union_all([cycle.wh.read(t, paths).groupBy(F.col(c).alias("status")).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("fact_table"), "status", "rows")
                      for t, c in FACT_STATUSES.items()])


def extract_changes(spark: SparkSession, root: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Rows that the cycle after a full load captures per source table, open records and parents included."""
    cycle = new_cycle(spark, root)
    cycle.run()
    batch = cycle.capture_changes(CycleOptions(cap=cap))
    return union_all([df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
                      for t, df in sorted(batch.items())])
