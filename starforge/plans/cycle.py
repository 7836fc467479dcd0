"""The load cycle: extract, transform, load, log, and save state last.

A cycle stages what it reads and cleans in its own run folder, so every step
after the extract works on one consistent snapshot and each step's output is
materialised exactly once.  Dimensions are written before facts, all tables
become visible together through one catalog commit, rejects and metrics are
appended with the run id, and the state (watermarks, checksums, product
fingerprints) is written only after the commit.  A run that stops before
the state write is marked Failed by the next run, which starts from the old
state; because every load is an idempotent merge, replaying its batch
duplicates nothing.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import assign_surrogate_keys
from ..operators.merge import upsert_tagged
from ..operators.quality import Outcome, union_all
from ..operators.scd import continue_history, replay_history, revise_current
from ..sources import capture
from ..sources.schemas import LOADER_COLUMNS
from ..sources.sinks import REJECT, Warehouse
from ..sources.tables import read_sources
from . import retail, warehouse
from .warehouse_jobs import open_ids

STATE_DDL = "key string, value string"
JOBS_AT_ONCE = 6
BROADCAST_ROWS = 100_000  # keys that may be sent to every task
HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"
RUN_DDL = "run_id long, trigger_type string, status string, event_at timestamp, error_message string"

# Natural key of every warehouse table (facts: their grain).
TABLE_KEYS: dict[str, list[str]] = {
    "dim_date": ["date_key"],
    "dim_order_status": ["status_name"], "dim_payment_method": ["method_name"],
    "dim_payment_status": ["status_name"], "dim_shipment_status": ["status_name"],
    "dim_return_status": ["status_name"],
    "dim_customer": ["user_id"], "dim_seller": ["user_id"], "dim_geography": ["address_id"],
    "dim_coupon": ["coupon_id"], "dim_tag": ["tag_id"], "dim_carrier": ["carrier_name"],
    "dim_product": ["product_id", "effective_from"],
    "bridge_product_tag": ["product_id", "version_from", "tag_id"],
    "fact_sales": ["order_item_id"], "fact_order_coupon": ["order_id", "coupon_id"],
    "fact_payment": ["payment_id"], "fact_shipment": ["shipment_id"], "fact_return": ["return_id"],
    "fact_review": ["review_id"], "fact_inventory_daily": ["date_key", "product_id"],
    "fact_cart_item": ["cart_id", "product_id"],
}
WAREHOUSE_TABLES = tuple(TABLE_KEYS)

TYPE1 = {
    "dim_customer": ("customer", "customer_key"), "dim_seller": ("seller", "seller_key"),
    "dim_geography": ("geography", "geo_key"), "dim_coupon": ("coupon", "coupon_key"),
    "dim_tag": ("tag", "tag_key"),
}
# Month partition column of each fact.
FACT_MONTH = {
    "fact_sales": "date_key", "fact_order_coupon": "date_key", "fact_payment": "date_key",
    "fact_shipment": "shipped_date_key", "fact_return": "date_key", "fact_review": "date_key",
    "fact_inventory_daily": "date_key", "fact_cart_item": "date_key",
}
# Id-watermarked tables and the state key each uses.
WATERMARKS = {
    "shop_users": "wm:users", "shop_orders": "wm:orders", "shop_payments": "wm:payments",
    "shop_shipments": "wm:shipment", "shop_returns": "wm:returns", "shop_reviews": "wm:product_reviews",
}
# Reference tables that are read again only if their rows changed.
CHECKSUMS = {
    "shop_categories": capture.category_checksum_fields, "shop_products": capture.product_checksum_fields,
    "shop_product_tags": capture.product_tag_checksum_fields,
}
# Datasets whose rows look up their order.
OF_ORDERS = ("sales", "order_coupon", "payment", "shipment", "return")
CAPPED = ("shop_orders", "shop_payments", "shop_shipments", "shop_returns", "shop_reviews")


@dataclass
class CycleOptions:
    run_date: dt.date = retail.DEFAULT_RUN_DATE
    inventory_dates: Sequence[dt.date] = warehouse.DEFAULT_INVENTORY_DATES
    cap: int | None = None                 # new ids per capped table and run; None = uncapped
    use_state: bool = True                 # False offers every source row again
    trigger: str = "manual"
    stop_before_state: bool = False        # simulate a crash after the warehouse commit


@dataclass
class CycleResult:
    run_id: int
    status: str
    table_rows: dict[str, int] = field(default_factory=dict)
    outcomes: dict[str, tuple[int, int, int]] = field(default_factory=dict)
    offered: dict[str, int] = field(default_factory=dict)
    load_rejects: dict[str, int] = field(default_factory=dict)


@dataclass
class ReferenceChanges:
    checksums: dict[str, str]     # of each reference table as it is now
    moved: set[str]               # tables whose checksum differs from the saved one
    products: DataFrame | None    # products that are new or changed; None if none is
    tree_moved: bool              # whether categories changed since products were last loaded


class Timer:
    def __init__(self):
        self.t0 = time.perf_counter()

    def seconds(self) -> float:
        return time.perf_counter() - self.t0


class Cycle:
    """One warehouse and its control tables, driven run by run."""

    def __init__(self, spark: SparkSession, warehouse_path: str, sources: str | dict[str, DataFrame]):
        """``sources`` is the folder of the raw extracts, or the tables themselves; later runs may get others."""
        self.spark = spark
        self.wh = Warehouse(spark, warehouse_path)
        self.sources = sources

    def _read_sources(self) -> dict[str, DataFrame]:
        return read_sources(self.spark, self.sources) if isinstance(self.sources, str) else dict(self.sources)

    # ------------------------------------------------------------------ control tables
    def runs(self) -> DataFrame | None:
        return self.wh.log("runs")

    def run_status(self) -> DataFrame:
        """Latest status per run."""
        runs = self.runs()
        if runs is None:
            return self.spark.createDataFrame([], "run_id long, status string")
        return runs.groupBy("run_id").agg(F.max_by("status", "event_at").alias("status"))

    def _event(self, run_id: int, trigger: str, status: str, error: str | None = None) -> None:
        row = self.spark.createDataFrame([(run_id, trigger, status, dt.datetime.now(), error)], RUN_DDL)
        self.wh.append(row, "runs")

    def next_run_id(self) -> int:
        runs = self.runs()
        if runs is None:
            return 1
        top = runs.agg(F.max("run_id").alias("m")).first()["m"]
        return int(top or 0) + 1

    def fail_stale_runs(self) -> list[int]:
        """Runs left Running (stopped before finishing) are marked Failed."""
        stale = [r["run_id"] for r in self.run_status().filter(F.col("status") == "Running").collect()]
        for rid in stale:
            self._event(rid, "recovery", "Failed", "stopped without a result")
        return stale

    def state(self) -> DataFrame:
        """The saved (key, value) state of the last successful run, empty at first."""
        st = self.wh.log("state")
        if st is None:
            return self.spark.createDataFrame([], STATE_DDL)
        last = st.agg(F.max("run_id").alias("m")).first()["m"]
        return st.filter(F.col("run_id") == last).select("key", "value")

    def fingerprints(self) -> DataFrame | None:
        fp = self._last("fingerprints")
        return None if fp is None else fp.select("product_id", "fp")

    def checksums(self) -> dict[str, str]:
        """Checksum of each reference table as the last successful run read it, none before the first one."""
        sums = self._last("checksums")
        return {} if sums is None else {r["table_name"]: r["checksum"] for r in sums.collect()}

    def _last(self, log: str) -> DataFrame | None:
        """What the latest run wrote to a log."""
        rows = self.wh.log(log)
        return None if rows is None else rows.filter(F.col("run_id") == rows.agg(F.max("run_id").alias("m")).first()["m"])

    def start(self, trigger: str) -> int:
        """Log a new run as Running, after marking unfinished ones Failed; returns its id."""
        self.fail_stale_runs()
        run_id = self.next_run_id()
        self._event(run_id, trigger, "Running")
        return run_id

    def history(self) -> DataFrame:
        """Every run with its trigger, status, times, error and number of rejects."""
        ended = F.col("status") != "Running"
        runs = self.runs().groupBy("run_id").agg(
            F.min_by("trigger_type", "event_at").alias("trigger_type"),
            F.coalesce(F.max(F.when(ended, F.col("status"))), F.lit("Running")).alias("status"),
            F.min("event_at").alias("started_at"), F.max(F.when(ended, F.col("event_at"))).alias("finished_at"),
            F.max("error_message").alias("error_message"))
        rejects = self.wh.log("rejects")
        if rejects is None:
            return runs.withColumn("rejects", F.lit(0).cast("long"))
        counts = rejects.groupBy(F.col("run_id").cast("long").alias("run_id")).agg(F.count("*").alias("rejects"))
        return runs.join(counts, "run_id", "left").withColumn("rejects", F.coalesce("rejects", F.lit(0).cast("long")))

    def capture_changes(self, o: CycleOptions) -> dict[str, DataFrame]:
        """The batch that a cycle would read now, by the saved state."""
        state = {r["key"]: r["value"] for r in self.state().collect()}
        raw = self._read_sources()
        return self._capture(raw, state, self._reference_changes(raw, o), self.wh.current_paths(), o)[0]

    # ------------------------------------------------------------------ the run
    def run(self, options: CycleOptions | None = None) -> CycleResult:
        o = options or CycleOptions()
        run_id = self.start(o.trigger)
        try:
            result = self._run(run_id, o)
        except Exception as exc:
            self._event(run_id, o.trigger, "Failed", str(exc) or type(exc).__name__)
            raise
        if o.stop_before_state:
            result.status = "Running"
            return result
        self._event(run_id, o.trigger, "Success")
        result.status = "Success"
        return result

    def _staging(self, run_id: int, name: str) -> str:
        return f"{self.wh.path}/staging/run-{run_id}/{name}"

    def _stage(self, df: DataFrame, run_id: int, name: str) -> tuple[DataFrame, int]:
        """Materialise ``df`` once in the run's staging folder; returns it read back and its row count."""
        path = self._staging(run_id, name)
        counts = write_observed(df, path)
        return self.spark.read.schema(df.schema).parquet(path), counts["rows"]

    def _stage_outcome(self, outcome: tuple[DataFrame, DataFrame], run_id: int,
                       name: str) -> tuple[DataFrame, DataFrame, int, int]:
        """Stage accepted rows and rejects of one step in a single job."""
        return write_outcome(outcome, self._staging(run_id, name))

    def _run(self, run_id: int, o: CycleOptions) -> CycleResult:
        metrics: list[tuple] = []
        state = {r["key"]: r["value"] for r in self.state().collect()} if o.use_state else {}
        paths = self.wh.current_paths()

        # ---- extract: capture the batch and stage it as one snapshot
        raw_all = self._read_sources()
        reference = self._reference_changes(raw_all, o)
        batch, proposed, manifest = self._capture(raw_all, state, reference, paths, o)
        raw, raw_rows = {}, {}
        if not state and o.cap is None:
            # Every source row is read: the immutable source files are the snapshot, so they are
            # only counted instead of copied.
            for name, df in raw_all.items():
                t = Timer()
                raw[name], n = df, df.count()
                raw_rows[name] = n
                metrics.append(("Extract", name, n, n, 0, t.seconds()))
        else:
            def extract(name: str) -> None:
                t = Timer()
                raw[name], n = self._stage(batch[name], run_id, f"raw/{name}")
                raw_rows[name] = n
                metrics.append(("Extract", name, n, n, 0, t.seconds()))
            side_by_side(extract, batch)
        self.wh.append(manifest.withColumn("run_id", F.lit(run_id)).withColumn("captured_at", F.current_timestamp()),
                       "manifest")

        # ---- transform: each dataset cleaned and staged once
        cleaners = retail.cleaners(self.spark, raw, o.run_date)
        cleaners["geography"] = lambda: retail.clean_geography(raw["shop_orders"], keep_order=True)
        ins = input_sizes(raw, raw_rows, o.run_date)
        cleaned: dict[str, tuple[DataFrame, DataFrame]] = {}
        transform_rejects = []

        def clean(name: str) -> None:
            t = Timer()
            acc, rej, n_acc, n_rej = self._stage_outcome(cleaners[name](), run_id, f"clean/{name}")
            cleaned[name] = (acc, rej)
            if name != "inventory":  # stock is judged once for each snapshot date, by the load
                transform_rejects.append(rej)
            metrics.append(("Transform", name, ins[name], n_acc, n_rej, t.seconds()))
        side_by_side(clean, [d for d in retail.DATASETS if d not in OF_ORDERS])

        def clean_of_orders(dims: warehouse.Dimensions) -> None:
            """Clean what belongs to orders, once these have been resolved against the dimensions just written."""
            orders, _ = self._stage(warehouse.resolve_orders(raw["shop_orders"], dims), run_id, "orders")
            cleaners.update(retail.cleaners(self.spark, raw | {"shop_orders": orders}, o.run_date))
            side_by_side(clean, OF_ORDERS)

        # The first cycle of a day snapshots the stock of every product, later ones only of changed products.
        last_day = state.get("inv:date")
        stock = (raw["shop_products"] if last_day == o.run_date.isoformat() else raw_all["shop_products"],
                 [o.run_date] if last_day else o.inventory_dates)

        # A changed category tree gives products new levels from today on, as far as their latest row is valid.
        revised = None
        if reference.tree_moved:
            newest = raw["shop_products"].groupBy(F.col("id").alias("product_id")).agg(F.max("extracted_at").alias("extracted_at"))
            revised = (o.run_date, cleaned["product"][0].join(newest, ["product_id", "extracted_at"], "left_semi"))

        # ---- load: dimensions, then facts; one commit for all
        result = CycleResult(run_id, "Running")
        new_paths, load_rejects = self._load(run_id, cleaned, clean_of_orders, paths, stock, revised, result, metrics)
        self.wh.commit(run_id, new_paths)

        # ---- logs, then state last
        rejects = union_all(transform_rejects + load_rejects).select(
            F.lit(run_id).cast("long").alias("run_id"), "source_table", "source_id", "rule_name", "reason",
            F.current_timestamp().alias("rejected_at"))
        self.wh.append(rejects, "rejects")
        self.wh.append(self.spark.createDataFrame(
            [(s, t, int(i), int(out), int(r), float(sec), (float(i) / sec if sec > 0 else None))
             for s, t, i, out, r, sec in metrics],
            "stage string, table_name string, rows_in long, rows_out long, rows_rejected long, "
            "seconds double, throughput double").withColumn("run_id", F.lit(run_id).cast("long"))
            .withColumn("logged_at", F.current_timestamp()), "metrics")
        if not o.stop_before_state:
            self._save_state(run_id, state, proposed, raw_all, reference.checksums, o)
        return result

    # ------------------------------------------------------------------ extract
    def _reference_changes(self, raw: dict[str, DataFrame], o: CycleOptions) -> ReferenceChanges:
        """What changed in the reference tables since the last successful run, by their saved checksums."""
        found = union_all([capture.table_checksum(raw[t], fields()).select(F.lit(t).alias("t"), "checksum")
                           for t, fields in CHECKSUMS.items()])
        now = {r["t"]: r["checksum"] for r in found.collect()}
        saved = self.checksums() if o.use_state else {}
        moved = {t for t in now if now[t] != saved.get(t)}
        products = None
        if "shop_products" in moved:
            products = capture.changed_since(latest_products(raw["shop_products"]), self.fingerprints() if saved else None)
        return ReferenceChanges(now, moved, products, bool(saved) and "shop_categories" in moved)

    def _capture(self, raw: dict[str, DataFrame], state: dict[str, str], reference: ReferenceChanges, paths, o: CycleOptions):
        """The batch of each source table, the proposed cursors and the manifest."""
        wm = {t: (int(state[k]) if k in state else None) for t, k in WATERMARKS.items()}
        manifest = capture.manifest({t: raw[t].select("id") for t in WATERMARKS}, wm)
        batch: dict[str, DataFrame] = {}
        proposed: dict[str, DataFrame] = {}
        users, proposed["wm:users"] = capture.extract_new_rows(raw["shop_users"], wm["shop_users"])
        batch["shop_users"] = users
        opened = None
        if paths and o.use_state:
            opened = open_ids(*[self.wh.read(t, paths) for t in ("fact_sales", "fact_payment", "fact_shipment",
                                                                 "fact_return")])
        open_table = {"shop_orders": "orders", "shop_payments": "payments", "shop_shipments": "shipment",
                      "shop_returns": "returns"}
        for t in CAPPED:
            ids = capture.capped_ids(raw[t].select("id"), wm[t], o.cap)
            proposed[WATERMARKS[t]] = capture.proposed_watermark(ids, wm[t])
            rows = raw[t].join(ids, "id", "left_semi")
            if opened is not None and t in open_table:
                extra = opened.filter(F.col("table_name") == open_table[t]).select("id").join(ids, "id", "left_anti")
                rows = rows.unionByName(raw[t].join(extra, "id", "left_semi"))
            batch[t] = rows
        orders = batch["shop_orders"].select("id")
        batch["shop_order_items"] = capture.children_of(orders, raw["shop_order_items"], "order_id")
        batch["shop_order_coupons"] = capture.children_of(orders, raw["shop_order_coupons"], "order_id")
        ts = state.get("ts:cart_items")
        cart, proposed["ts:cart_items"] = capture.extract_lookback(
            raw["shop_cart_items"], dt.datetime.fromisoformat(ts) if ts else None)
        batch["shop_cart_items"] = cart
        # Tag links and categories are needed by changed products, and if they changed themselves.
        changed = reference.products
        none = {t: self.spark.createDataFrame([], raw[t].schema) for t in CHECKSUMS}
        some = reference.tree_moved or changed is not None and not changed.isEmpty()
        products = none["shop_products"]
        if changed is not None:
            products = raw["shop_products"].join(changed.select(F.col("product_id").alias("id")), "id", "left_semi")
        if reference.tree_moved:  # every product may have new levels: its latest row is judged again
            rest = latest_products(raw["shop_products"])
            products = products.unionByName(rest if changed is None else rest.join(
                changed.select(F.col("product_id").alias("id")), "id", "left_anti"))
        batch["shop_products"] = products
        for t in ("shop_categories", "shop_product_tags"):
            batch[t] = raw[t] if some or t in reference.moved else none[t]
        # Parents the batch refers to but does not hold are looked up by id.
        return self._with_parents(batch, raw), proposed, manifest

    def _with_parents(self, batch: dict[str, DataFrame], raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Add parents the batch refers to but does not hold, looked up by id (return -> line -> order)."""
        def lookup(table: str, held: DataFrame, needed: DataFrame) -> DataFrame:
            ids = needed.filter(F.col("id").isNotNull()).distinct().join(held.select("id"), "id", "left_anti")
            return held.unionByName(raw[table].join(ids, "id", "left_semi"))

        lines = lookup("shop_order_items", batch["shop_order_items"],
                       batch["shop_returns"].select(F.col("order_item_id").alias("id")))
        orders = lookup("shop_orders", batch["shop_orders"], union_all(
            [batch[t].select(F.col("order_id").alias("id")) for t in ("shop_payments", "shop_shipments")]
            + [lines.select(F.col("order_id").alias("id"))]))
        products = lookup("shop_products", batch["shop_products"], union_all([
            lines.select(F.col("product_id").alias("id")),
            batch["shop_reviews"].select(F.col("product_id").alias("id")),
            batch["shop_cart_items"].select(F.col("product_id").alias("id"))]))
        users = lookup("shop_users", batch["shop_users"], union_all([
            products.select(F.col("seller_id").alias("id")), orders.select(F.col("user_id").alias("id")),
            batch["shop_cart_items"].select(F.col("user_id").alias("id"))]))
        out = dict(batch)
        # Lines fetched only as parents of returns are lookup context: they are never loaded as sales,
        # because the rest of their order (needed for its discount allocation) is not in the batch.
        out.update({"parent_order_items": lines, "shop_orders": orders, "shop_products": products,
                    "shop_users": users})
        return out

    # ------------------------------------------------------------------ load
    def _load(self, run_id, cleaned, clean_of_orders, paths, stock, revised, result: CycleResult, metrics):
        """Merge the cleaned batch into the warehouse.

        ``clean_of_orders`` adds the datasets of orders to ``cleaned``, given the customers and addresses.
        ``stock`` is the product feed and the dates to snapshot; ``revised`` is None, or a date and the products
        whose values hold from then on though the feed has no new row of them.
        """
        new_paths: dict[str, str] = {}
        load_rejects: list[DataFrame] = []
        old = {t: self.wh.read(t, paths) for t in WAREHOUSE_TABLES}

        def write(table: str, merged: DataFrame, offered: int, t: Timer, rejected: int = 0, partition_by=()):
            """Write a merged table (tagged with ``_outcome``) and record its counts."""
            path = self.wh.table_path(table, run_id)
            c = write_observed(merged, path, partition_by=partition_by, outcome_col="_outcome")
            new_paths[table] = path
            result.table_rows[table] = c["rows"]
            result.outcomes[table] = (c["inserted"], c["updated"], c["unchanged"])
            result.offered[table] = offered
            result.load_rejects[table] = rejected
            metrics.append(("Load", table, offered, c["inserted"] + c["updated"], rejected, t.seconds()))

        def keep(table: str, offered: int, t: Timer):
            """A fixed table already holding every member: keep its current version."""
            rows = self.wh.read(table, paths).count()
            result.table_rows[table] = rows
            result.outcomes[table] = (0, 0, offered)
            result.offered[table] = offered
            result.load_rejects[table] = 0
            metrics.append(("Load", table, offered, 0, 0, t.seconds()))

        # fixed dimensions: written once, kept while they hold every member
        fixed = {"dim_date": warehouse.build_calendar(self.spark, warehouse.CALENDAR_FIRST, warehouse.CALENDAR_LAST)}
        fixed.update(warehouse.label_dimensions(self.spark))
        sizes = {"dim_date": (warehouse.CALENDAR_LAST - warehouse.CALENDAR_FIRST).days + 1}
        sizes.update({t: len(v[2]) for t, v in warehouse.LABEL_DIMENSIONS.items()})

        def load_fixed(table: str) -> None:
            t, prior = Timer(), old[table]
            if prior is not None and fixed[table].join(prior, TABLE_KEYS[table], "left_anti").isEmpty():
                keep(table, sizes[table], t)
            else:
                write(table, upsert_tagged(prior, fixed[table], TABLE_KEYS[table]), sizes[table], t)
        side_by_side(load_fixed, fixed)

        # type-1 dimensions with stable surrogate keys
        def load_type1(table: str) -> None:
            t, (dataset, key_col) = Timer(), TYPE1[table]
            nk = TABLE_KEYS[table]
            members = cleaned[dataset][0]
            prior = old[table]
            offered = result_count(metrics, "Transform", dataset)
            keyed = assign_surrogate_keys(members, None if prior is None else prior.select(*nk, key_col), nk,
                                          key_col).drop("is_new")
            batch = keyed.select(key_col, *members.columns)
            if table == "dim_geography" and prior is not None:
                # The order with the lowest id spells an address, whichever cycle reads it.
                known = prior.select(*nk, F.col("spelled_by").alias("_known"))
                batch = batch.join(known, nk, "left").filter(F.col("_known").isNull() | (F.col("spelled_by") <= F.col("_known"))).drop("_known")
            write(table, upsert_tagged(prior, batch, nk), offered, t)
        side_by_side(load_type1, TYPE1)

        dims = warehouse.Dimensions(
            **{role: self.spark.read.parquet(new_paths[table]) for role, table in (
                ("customer", "dim_customer"), ("seller", "dim_seller"), ("geography", "dim_geography"), ("coupon", "dim_coupon"), ("tag", "dim_tag"))},
            carrier=None, product=None, labels=warehouse.label_dimensions(self.spark))
        clean_of_orders(dims)

        # carriers: one member per name ignoring case and accents, insert-only
        t = Timer()
        seen = warehouse.carrier_members(cleaned["shipment"][0]).select("carrier_name")
        prior = old["dim_carrier"]
        if prior is None:
            fresh = seen
        else:
            fresh = seen.join(prior.select(F.col("carrier_name").alias("_old")),
                              F.collate(seen["carrier_name"], warehouse.CARRIER_COLLATION)
                              == F.collate(F.col("_old"), warehouse.CARRIER_COLLATION), "left_anti")
        keyed = assign_surrogate_keys(fresh, None if prior is None else prior.select("carrier_name", "carrier_key"),
                                      ["carrier_name"], "carrier_key").drop("is_new")
        carriers = keyed.select("carrier_key", "carrier_name").withColumn("_outcome", F.lit("inserted"))
        merged = carriers if prior is None else prior.withColumn("_outcome", F.lit("unchanged")).unionByName(carriers)
        write("dim_carrier", merged, seen.count(), t)

        # type-2 products
        t = Timer()
        polls = cleaned["product"][0]
        prior = old["dim_product"]
        if prior is None:
            versions = replay_history(polls, "product_id", "extracted_at", warehouse.PRODUCT_TRACKED)
        else:
            versions = continue_history(prior.drop("product_key"), polls, "product_id", "extracted_at",
                                        warehouse.PRODUCT_TRACKED)
            if revised:
                versions = revise_current(versions, revised[1], revised[0], "product_id", warehouse.PRODUCT_TRACKED)
        nk = TABLE_KEYS["dim_product"]
        keyed = assign_surrogate_keys(versions, None if prior is None else prior.select(*nk, "product_key"), nk,
                                      "product_key").drop("is_new")
        dim_product = keyed.select("product_key", *versions.columns)
        if prior is not None:
            dim_product, _ = self._stage(dim_product, run_id, "dim_product")
        write("dim_product", upsert_tagged(prior, dim_product, nk), result_count(metrics, "Transform", "product"), t)
        dim_product = self.spark.read.parquet(new_paths["dim_product"])

        # bridge (insert-only): links of current versions, judged against the tags just written
        t = Timer()
        links, bridge_rejects = warehouse.load_bridge(cleaned["product_tag"][0],
                                                      self.spark.read.parquet(new_paths["dim_tag"]), dim_product)
        links, bridge_rejects, _, n_rej = self._stage_outcome((links, bridge_rejects), run_id, "bridge")
        load_rejects.append(bridge_rejects)
        merged = upsert_tagged(old["bridge_product_tag"], links, TABLE_KEYS["bridge_product_tag"])
        write("bridge_product_tag", merged, result_count(metrics, "Transform", "product_tag"), t, n_rej)

        # facts, resolved against the dimensions just written
        dims = replace(dims, carrier=self.spark.read.parquet(new_paths["dim_carrier"]).select("carrier_name"), product=dim_product)
        products, dates = stock
        facts = warehouse.load_facts(cleaned, dims, products, dates)
        load_rejects.append(warehouse.inventory_snapshots(products, dates)[1])

        def load_fact(table: str) -> None:
            t = Timer()
            if table in paths:
                rows, rejected, n_rows, n_rej = self._stage_outcome(facts[table], run_id, f"fact/{table}")
                self._merge_fact_months(table, rows, n_rows, paths, run_id, result, new_paths)
            else:  # every month is new, so the month folders written are the table
                path = self.wh.table_path(table, run_id)
                _, rejected, n_rows, n_rej = write_outcome(facts[table], path, fact_month(table))
                new_paths[table] = {name: f"{path}/_kind=accepted/{name}" for name in self.wh.list_parts(f"{path}/_kind=accepted")} if n_rows else {}
                result.table_rows[table], result.outcomes[table] = n_rows, (n_rows, 0, 0)
            load_rejects.append(rejected)
            metrics.append(("Load", table, n_rows + n_rej, sum(result.outcomes[table][:2]), n_rej, t.seconds()))
            result.offered[table] = n_rows + n_rej
            result.load_rejects[table] = n_rej
        side_by_side(load_fact, warehouse.FACT_TABLES)
        return new_paths, load_rejects

    def _merge_fact_months(self, table: str, rows: DataFrame, n_rows: int, paths, run_id: int, result: CycleResult,
                           new_paths: dict) -> None:
        """Upsert ``rows`` (``n_rows`` of them) into a month-partitioned fact, rewriting only the months the batch touches.

        Touched months are those of the batch rows and those holding a key of
        the batch today (a row can move to another month, for example when a
        shipment gets its shipped date).  Only those months are read and
        rewritten; the rest of the table stays where it is.
        """
        keys = TABLE_KEYS[table]
        month = fact_month(table)
        prior_all = self.wh.read(table, paths)
        path = self.wh.table_path(table, run_id)
        if prior_all is None:
            # The table has no rows yet: every month is new, so the written month folders are the table.
            c = write_observed(rows.withColumn("_outcome", F.lit("inserted")).withColumn("month", month), path,
                               partition_by=("month",), outcome_col="_outcome")
            new_paths[table] = {name: f"{path}/{name}" for name in self.wh.list_parts(path)}
            result.table_rows[table] = c["rows"]
            result.outcomes[table] = (c["inserted"], 0, 0)
            return
        labels = {month_label(r["m"]) for r in rows.select(month.alias("m")).distinct().collect()}
        # Only months without new rows can hold keys that moved away, so they alone are searched.
        others = self.wh.read(table, paths, parts=[part for part in paths[table] if part not in labels])
        if others is not None:
            # Key columns take little room in files, so their size there doesn't tell whether they fit a broadcast.
            offered = rows.select(*keys) if n_rows <= BROADCAST_ROWS else rows.select(*keys).hint("merge")
            moved = others.join(offered, keys, "left_semi")
            labels |= {month_label(r["m"]) for r in moved.select(month.alias("m")).distinct().collect()}
        merged = upsert_tagged(self.wh.read(table, paths, parts=list(labels)), rows, keys).withColumn("month", month)
        c = write_observed(merged, path, partition_by=("month",), outcome_col="_outcome")
        written = {label: f"{path}/{label}" for label in labels}
        new_paths[table] = {label: (p if self.wh.exists(p) else "") for label, p in written.items()}
        current = self.wh.read(table, {table: {**paths.get(table, {}), **new_paths[table]}})
        result.table_rows[table] = 0 if current is None else current.count()
        result.outcomes[table] = (c["inserted"], c["updated"], c["unchanged"])

    # ------------------------------------------------------------------ state
    def _save_state(self, run_id: int, old: dict[str, str], proposed: dict[str, DataFrame],
                    raw: dict[str, DataFrame], checksums: dict[str, str], o: CycleOptions) -> None:
        values = dict(old)
        parts = [df.select(F.lit(key).alias("key"), F.col(df.columns[0]).cast("string").alias("value"))
                 for key, df in proposed.items()]
        for r in union_all(parts).collect():
            if r["value"] is not None:
                values[r["key"]] = r["value"][:19] if r["key"].startswith("ts:") else r["value"]
        values |= {"fp:categories": checksums["shop_categories"], "fp:products": checksums["shop_products"], "inv:date": o.run_date.isoformat()}
        fps = capture.current_fingerprints(raw["shop_products"])
        fps.withColumn("run_id", F.lit(run_id).cast("long")).write.mode("append").partitionBy("run_id").parquet(
            f"{self.wh.path}/_fingerprints")
        self.wh.append(self.spark.createDataFrame([(run_id, t, c) for t, c in sorted(checksums.items())],
                                                  "run_id long, table_name string, checksum string").coalesce(1), "checksums")
        st = self.spark.createDataFrame(sorted(values.items()), STATE_DDL).withColumn("run_id", F.lit(run_id))
        self.wh.append(st.coalesce(1), "state")


def side_by_side(work: Callable[[str], None], tables: Iterable[str]) -> None:
    """Do the same work for several tables at once; each starts Spark jobs of its own.  The first error ends it."""
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        for _ in pool.map(work, tables):
            pass


def fact_month(table: str) -> Column:
    """The month of a fact row, by which its table is parted."""
    return (F.col(FACT_MONTH[table]) / 100).cast("int")


def month_label(month: int | None) -> str:
    """The name of a month's partition folder."""
    return f"month={HIVE_NULL if month is None else month}"


def write_observed(df: DataFrame, path: str, partition_by: Sequence[str] = (), outcome_col: str | None = None,
                   kinds: Sequence[str] = ()) -> dict[str, int]:
    """Write ``df`` as Parquet and return its row count (and outcome or kind counts) from the same job."""
    exprs = [F.count(F.lit(1)).alias("rows")]
    if outcome_col:
        exprs += [F.count(F.when(F.col(outcome_col) == k, 1)).alias(k) for k in ("inserted", "updated", "unchanged")]
    exprs += [F.count(F.when(F.col("_kind") == k, 1)).alias(k) for k in kinds]
    obs = Observation()
    out = df.observe(obs, *exprs)
    if outcome_col:
        out = out.drop(outcome_col)
    writer = out.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return {k: int(v) for k, v in obs.get.items()}


def write_outcome(outcome: tuple[DataFrame, DataFrame], path: str, month: Column | None = None) -> tuple[DataFrame, DataFrame, int, int]:
    """Write accepted rows and rejects to folders of their own below ``path``, there parted by ``month`` if given."""
    accepted, rejects = outcome
    spark = accepted.sparkSession
    if isinstance(outcome, Outcome):
        tagged = outcome.rows
    else:
        tagged = accepted.withColumn("_kind", F.lit("accepted")).unionByName(
            rejects.withColumn("_kind", F.lit("rejected")), allowMissingColumns=True)
    extra = [c for c in rejects.columns if c not in accepted.columns]
    tagged = tagged.select(*accepted.columns, F.struct(*extra).alias(REJECT), "_kind")
    schema = tagged.drop("_kind").schema
    if month is not None:
        tagged = tagged.withColumn("month", month)
    counts = write_observed(tagged, path, partition_by=("_kind",) if month is None else ("_kind", "month"), kinds=("accepted", "rejected"))

    def part(kind: str, like: DataFrame, columns: Sequence) -> DataFrame:
        if counts[kind] == 0:
            return spark.createDataFrame([], like.schema)
        return spark.read.schema(schema).parquet(f"{path}/_kind={kind}").select(*columns)
    shown = [F.col(REJECT)[c].alias(c) if c in extra else F.col(c) for c in rejects.columns]
    return part("accepted", accepted, accepted.columns), part("rejected", rejects, shown), counts["accepted"], counts["rejected"]


def result_count(metrics: list[tuple], stage: str, table: str) -> int:
    """Rows accepted by an earlier stage of this run (from its recorded metrics)."""
    for s, t, _i, out, _r, _sec in metrics:
        if s == stage and t == table:
            return int(out)
    return 0


def input_sizes(raw: dict[str, DataFrame], raw_rows: dict[str, int], run_date) -> dict[str, int]:
    """Input size each cleaning step is judged against; distinct counts come from one job."""
    counts = union_all([
        raw["shop_orders"].agg(F.count_distinct("shipping_address_id").alias("n")).select(F.lit("geography").alias("k"), "n"),
        raw["shop_order_coupons"].agg(F.count_distinct("coupon_id").alias("n")).select(F.lit("coupon").alias("k"), "n"),
        raw["shop_product_tags"].agg(F.count_distinct("tag_id").alias("n")).select(F.lit("tag").alias("k"), "n"),
        raw["shop_cart_items"].select("cart_id", "product_id").distinct().agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("cart_item").alias("k"), "n"),
        retail.latest_as_of(raw["shop_products"], run_date).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("inventory").alias("k"), "n"),
    ])
    got = {r["k"]: int(r["n"]) for r in counts.collect()}
    return {
        "customer": raw_rows["shop_users"], "seller": raw_rows["shop_products"], "geography": got["geography"],
        "product": raw_rows["shop_products"], "coupon": got["coupon"], "tag": got["tag"],
        "product_tag": raw_rows["shop_product_tags"], "sales": raw_rows["shop_order_items"],
        "order_coupon": raw_rows["shop_order_coupons"], "payment": raw_rows["shop_payments"],
        "shipment": raw_rows["shop_shipments"], "return": raw_rows["shop_returns"],
        "review": raw_rows["shop_reviews"], "inventory": got["inventory"], "cart_item": got["cart_item"],
    }


def latest_products(products: DataFrame) -> DataFrame:
    return retail.latest_feed_rows(products.select(*LOADER_COLUMNS["shop_products"]))
