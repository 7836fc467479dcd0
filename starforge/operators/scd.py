"""Type-2 history: replaying polls of an entity into non-overlapping versions.

Rules applied to each poll, in time order, against the entity's current version:

* no current version: insert one valid from 1900-01-01 to 9999-12-31;
* same tracked values: nothing;
* different, and the current version started on the poll's run date: overwrite it in place;
* different otherwise: close the current version the day before and open a new one.

Because the current version always ends up holding the tracked values of the
latest poll, a poll changes something exactly when it differs from the poll
before it.  So the result is computable set-wise: the first version carries
the first poll's values, and every run date with a change opens one version
holding the values of that date's last poll.  The polls of each day are
scanned by themselves and hand their last values to the next day, so an entity
with very many polls is spread over as many tasks as it has days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .merge import rows_differ

EPOCH = dt.date(1900, 1, 1)
FAR_FUTURE = dt.date(9999, 12, 31)


def replay_history(polls: DataFrame, key: str, order_col: str, tracked: Sequence[str],
                   extra: Sequence[str] = (), current: DataFrame | None = None) -> DataFrame:
    """Versions of each ``key`` after applying ``polls`` in ``order_col`` order.

    ``polls`` holds key, order_col (a timestamp whose date is the run date),
    the tracked columns and ``extra`` untracked columns (carried from the
    poll that set the version's values).  ``current`` optionally holds the
    entity's current versions (key, effective_from, tracked, extra) to
    continue from; closed versions are the caller's to keep.

    Output: key, effective_from, effective_to, is_current, tracked..., extra...
    """
    values = list(tracked) + list(extra)
    rows = polls.select(
        key, *values,
        F.to_date(order_col).alias("_day"),
        F.col(order_col).cast("timestamp_ntz").alias("_ord"),
        F.lit(False).alias("_seed"),
    )
    if current is not None:
        seeds = current.select(
            key, *values,
            F.col("effective_from").alias("_day"),
            F.lit(None).cast("timestamp_ntz").alias("_ord"),
            F.lit(True).alias("_seed"),
        )
        rows = seeds.unionByName(rows)
    # One row per key and day: its first and last values, and whether they changed in between.
    in_day = Window.partitionBy(key, "_seed", "_day").orderBy(F.col("_ord").asc_nulls_first())
    prev = [F.lag(c).over(in_day).alias(f"_p_{c}") for c in tracked]
    sequenced = rows.select("*", F.row_number().over(in_day).alias("_rn"), *prev)
    moved = (F.col("_rn") > 1) & rows_differ("", "_p_", tracked)
    days = sequenced.groupBy(key, "_seed", "_day").agg(
        F.max(moved).alias("_moved"), F.min_by(F.struct(*values), "_rn").alias("_first"), F.max_by(F.struct(*values), "_rn").alias("_last"),
        F.max("_ord").alias("_ord"))
    # Each day then starts from the last values of the day before it.
    by_key = Window.partitionBy(key).orderBy(F.col("_seed").desc(), "_day")
    days = days.select("*", F.lag("_last").over(by_key).alias("_before"), F.max("_ord").over(Window.partitionBy(key)).alias("last_seen_at"))
    fresh = F.col("_before").isNull()
    changed = F.col("_moved") | (~fresh & rows_differ("_first.", "_before.", tracked))

    first = F.struct(F.when(F.col("_seed"), F.col("_day")).otherwise(F.lit(EPOCH)).alias("effective_from"), F.lit(0).alias("_prio"), F.col("_first").alias("_values"))
    opened = F.struct(F.col("_day").alias("effective_from"), F.lit(1).alias("_prio"), F.col("_last").alias("_values"))
    # All that follows stays within a key, so the days are not dealt out again.
    begun = days.select(key, "last_seen_at", F.explode(F.array_compact(F.array(F.when(fresh, first), F.when(changed, opened)))).alias("_b"))
    # A change on the day the current version opened overwrites that version.
    versions = begun.groupBy(key, F.col("_b.effective_from").alias("effective_from")).agg(
        F.max_by("_b._values", "_b._prio").alias("_v"), F.max("last_seen_at").alias("last_seen_at"))
    nxt = F.lead("effective_from").over(Window.partitionBy(key).orderBy("effective_from"))
    return versions.select(
        key, "effective_from",
        F.coalesce(F.date_sub(nxt, 1), F.lit(FAR_FUTURE)).alias("effective_to"),
        nxt.isNull().alias("is_current"),
        *[F.col("_v")[c].alias(c) for c in values], "last_seen_at",
    )


def continue_history(dimension: DataFrame, polls: DataFrame, key: str, order_col: str,
                     tracked: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Apply new polls to an existing type-2 dimension (key, effective_from, effective_to,
    is_current, tracked..., extra..., last_seen_at).

    Polls at or before a key's ``last_seen_at`` were applied already and are
    skipped, so offering the same feed again changes nothing.  Closed
    versions of touched keys stay as they were.
    """
    cols = [key, "effective_from", "effective_to", "is_current", *tracked, *extra, "last_seen_at"]
    dimension = dimension.select(*cols)
    seen = dimension.filter(F.col("is_current")).select(key, F.col("last_seen_at").alias("_seen"))
    polls = polls.join(seen, key, "left").filter(
        F.col("_seen").isNull() | (F.col(order_col) > F.col("_seen"))).drop("_seen")
    touched = polls.select(key).distinct()
    current = dimension.filter(F.col("is_current")).join(touched, key, "left_semi")
    replayed = replay_history(polls, key, order_col, tracked, extra, current=current)
    untouched = dimension.join(touched, key, "left_anti")
    closed = dimension.filter(~F.col("is_current")).join(touched, key, "left_semi")
    return untouched.unionByName(closed).unionByName(replayed.select(*cols))


def revise_current(dimension: DataFrame, values: DataFrame, day: dt.date, key: str, tracked: Sequence[str]) -> DataFrame:
    """Give current versions the tracked values that ``values`` (one row per key) has for them from ``day`` on.

    A version whose values differ ends the day before, and a new one begins; one that began on ``day`` is overwritten.
    Versions of other keys, closed ones and all other columns stay as they are.  It is one join and no window, so a
    change that reaches every key costs no more than rewriting the dimension.
    """
    new = values.select(F.col(key), *[F.col(c).alias(f"_n_{c}") for c in tracked], F.lit(True).alias("_given"))
    joined = dimension.join(new, key, "left")
    differs = F.col("is_current") & F.col("_given").isNotNull() & rows_differ("", "_n_", tracked)

    def version(**changed: Column) -> Column:
        return F.struct(*[changed.get(c, F.col(c)).alias(c) for c in dimension.columns])
    given = {c: F.col(f"_n_{c}") for c in tracked}
    closed = version(effective_to=F.lit(day - dt.timedelta(days=1)), is_current=F.lit(False))
    versions = (F.when(~differs, F.array(version())).when(F.col("effective_from") == F.lit(day), F.array(version(**given)))
                .otherwise(F.array(closed, version(effective_from=F.lit(day), **given))))
    return joined.select(F.explode(versions).alias("_v")).select("_v.*")
