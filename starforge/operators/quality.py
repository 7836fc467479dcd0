"""Ordered quarantine rules and de-duplication.

Every validating step returns accepted rows and rejects.  A reject is a row
``(source_table, source_id, rule_name, reason)``; ids are text so that
composite keys (``'<order>-<coupon>'``) fit the same column.

De-duplication is written as aggregations, not windows over a key: copies are
counted with a map-side partial aggregate before the shuffle, so a key holding
a large share of the rows costs one small partial row per task rather than one
huge sort group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_COLUMNS = ["source_table", "source_id", "rule_name", "reason"]
REJECT_DDL = "source_table string, source_id string, rule_name string, reason string"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_text(*cols) -> Column:
    """Reject id text: one key as decimal text, several joined by '-'."""
    parts = [_col(c).cast("string") for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)


class Rule:
    """A named rule: rows for which ``fails`` is true (or NULL) are rejected."""

    def __init__(self, name: str, fails: Column, reason):
        self.name = name
        self.fails = fails
        self.reason = reason if isinstance(reason, Column) else F.lit(reason)


def first_failure(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``_rule``/``_reason`` naming the first rule each row fails (NULL if none).

    A NULL predicate counts as a failure, so a missing field can never pass a
    rule by accident.
    """
    rule = F.lit(None).cast("string")
    reason = F.lit(None).cast("string")
    for r in reversed(rules):
        failed = F.coalesce(r.fails, F.lit(True))
        rule = F.when(failed, F.lit(r.name)).otherwise(rule)
        reason = F.when(failed, r.reason.cast("string")).otherwise(reason)
    return df.withColumn("_rule", rule).withColumn("_reason", reason)


def split_outcome(tagged: DataFrame, source_table: str, source_id: Column) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (helper columns dropped) and their rejects."""
    accepted = tagged.filter(F.col("_rule").isNull()).drop("_rule", "_reason")
    rejects = tagged.filter(F.col("_rule").isNotNull()).select(
        F.lit(source_table).alias("source_table"),
        source_id.cast("string").alias("source_id"),
        F.col("_rule").alias("rule_name"),
        F.col("_reason").alias("reason"),
    )
    return accepted, rejects


def quarantine(df: DataFrame, rules: Sequence[Rule], source_table: str, source_id) -> tuple[DataFrame, DataFrame]:
    """Apply ordered rules; each row is accepted, or rejected once under the first rule it fails."""
    return split_outcome(first_failure(df, rules), source_table, _col(source_id))


class Outcome(tuple):
    """(accepted rows, rejects) of one step, which also holds both in one frame.

    ``rows`` has the columns of both and ``_kind``, 'accepted' or 'rejected'.
    Whoever needs both writes ``rows``: the two frames read different columns,
    so Spark would run the joins below them once for each.
    """

    rows: DataFrame

    def __new__(cls, accepted: DataFrame, rejects: DataFrame, rows: DataFrame):
        self = super().__new__(cls, (accepted, rejects))
        self.rows = rows
        return self


def settle(tagged: DataFrame, columns: Sequence, source_table: str, source_id: Column, repeats: DataFrame | None = None,
           repeat_rule: Column | None = None, repeat_reason: str | Column = "duplicate row") -> Outcome:
    """The outcome of rows tagged by ``first_failure``: accepted ones as ``columns``, the others as rejects.

    With ``repeats``, the rejects of further copies, ``tagged`` counts each row's copies in ``copies``;
    ``repeat_rule`` and ``repeat_reason`` say what ``repeats`` holds against them.
    """
    accepted = tagged.filter(F.col("_rule").isNull()).select(*columns)
    rejects = split_outcome(tagged, source_table, source_id)[1]
    first = F.lit(True)
    if repeats is not None:
        rejects = repeats.unionByName(rejects)
        tagged = tagged.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        first = F.col("_copy") == 1
    ok = first & F.col("_rule").isNull()
    reject = {
        "source_table": F.lit(source_table), "source_id": source_id.cast("string"),
        "rule_name": F.when(first, F.col("_rule")).otherwise(F.lit("dedup") if repeat_rule is None else repeat_rule),
        "reason": F.when(first, F.col("_reason")).otherwise(repeat_reason if isinstance(repeat_reason, Column) else F.lit(repeat_reason)),
    }
    values = [F.when(ok, _col(c)) for c in columns]
    shown = [(v.otherwise(reject.pop(name)) if name in reject else v).alias(name) for name, v in zip(accepted.columns, values)]
    rows = tagged.select(*shown, *[F.when(~ok, v).alias(name) for name, v in reject.items()],
                         F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("_kind"))
    return Outcome(accepted, rejects, rows)


def collapse_copies(df: DataFrame, keys: Sequence[str], copies_col: str = "copies") -> DataFrame:
    """One row per key with the number of rows that carried it.

    Rows sharing a key are expected to be identical copies; if they are not,
    the smallest row (by all columns) is kept so that the choice is
    deterministic and survives a recomputed task.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(copies_col))
    agg = df.groupBy(*keys).agg(
        F.min(F.struct(*others)).alias("_row"),
        F.count(F.lit(1)).alias(copies_col),
    )
    return agg.select(*keys, *[F.col("_row")[c].alias(c) for c in others], copies_col)


def copy_rejects(collapsed: DataFrame, source_table: str, source_id: Column,
                 copies_col: str = "copies", reason: str = "duplicate row") -> DataFrame:
    """One 'dedup' reject for every copy after the first."""
    return (
        collapsed.filter(F.col(copies_col) > 1)
        .select(source_id.cast("string").alias("source_id"),
                F.explode(F.sequence(F.lit(2), F.col(copies_col).cast("int"))).alias("_n"))
        .select(F.lit(source_table).alias("source_table"), "source_id",
                F.lit("dedup").alias("rule_name"), F.lit(reason).alias("reason"))
    )


def dedup_first_seen(df: DataFrame, keys: Sequence[str], source_table: str,
                     source_id: Column | None = None, parent: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The first row of each key is kept; every further row is a 'dedup' reject.

    ``parent`` names a column that copies have in common.  Rows are then dealt out by it, so that
    looking up their parents does not move them again.

    Returns (one row per key with a ``copies`` column, dedup rejects).
    """
    collapsed = collapse_copies(df, keys) if parent is None else collapse_copies(df.repartition(parent), [parent, *keys])
    sid = source_id if source_id is not None else id_text(*keys)
    return collapsed, copy_rejects(collapsed, source_table, sid)


def dedup_first_valid(df: DataFrame, key: str, order_col: str, valid) -> DataFrame:
    """Judge rows when the first *valid* row of a key claims it.

    Walking a key's rows in ``order_col`` order: before a row is accepted, a
    valid row is accepted and an invalid one keeps its own reject; after that
    every row is a duplicate.  Rows equal in (key, order value) are copies and
    are collapsed first.  The claim is found with one aggregation (the
    earliest valid order value per key) and each group of copies is judged
    against it, so no window ever has to hold a whole key.

    ``valid`` is a function from the collapsed frame's columns to a boolean
    Column.  Output: the collapsed rows with ``rows``, ``accepted``,
    ``invalid`` and ``dedup`` counts.
    """
    groups = collapse_copies(df, [key, order_col], "rows")
    groups = groups.withColumn("_valid", F.coalesce(valid(groups) if callable(valid) else valid, F.lit(False)))
    claims = groups.filter(F.col("_valid")).groupBy(key).agg(F.min(order_col).alias("_claim"))
    judged = groups.join(claims, key, "left")
    before = F.col("_claim").isNull() | (F.col(order_col) < F.col("_claim"))
    at = F.col(order_col) == F.col("_claim")
    return judged.select(
        *groups.columns[:-1],
        F.when(at, 1).otherwise(0).cast("long").alias("accepted"),
        F.when(before, F.col("rows")).otherwise(0).cast("long").alias("invalid"),
        F.when(at, F.col("rows") - 1).when(~before, F.col("rows")).otherwise(0).cast("long").alias("dedup"),
    )


def repeat_rejects(df: DataFrame, count_col: str, source_table: str, source_id: Column, rule: str,
                   reason) -> DataFrame:
    """``count_col`` reject rows per input row (none when the count is 0)."""
    reason_col = reason if isinstance(reason, Column) else F.lit(reason)
    return (
        df.filter(F.col(count_col) > 0)
        .select(source_id.cast("string").alias("source_id"), reason_col.cast("string").alias("reason"),
                F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int"))).alias("_n"))
        .select(F.lit(source_table).alias("source_table"), "source_id", F.lit(rule).alias("rule_name"), "reason")
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (a list of sort expressions).

    Written as ``max`` over a struct, which Spark aggregates partially on the
    map side; ties on every ordering column fall back to the greatest row.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others])
    agg = df.groupBy(*keys).agg(F.max(ordering).alias("_row"))
    return agg.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def nulls_oldest(c) -> list[Column]:
    """Sort expressions placing NULL before any value."""
    col = _col(c)
    return [col.isNotNull(), col]


def reject_orphan_keys(df: DataFrame, resolved: Sequence[tuple[str, Column]], source_table: str,
                       source_id: Column) -> tuple[DataFrame, DataFrame]:
    """Reject rows with unresolved dimensions, naming every missing one in declared order.

    ``resolved`` lists (dimension name, column that is NULL when unresolved).
    """
    return quarantine(df, [orphan_key_rule(resolved)], source_table, source_id)


def orphan_key_rule(resolved: Sequence[tuple[str, Column]]) -> Rule:
    """Fails when any dimension is unresolved; the reason names them in declared order."""
    missing = F.concat_ws(", ", *[F.when(col.isNull(), F.lit(name)) for name, col in resolved])
    any_missing = F.lit(False)
    for _, col in resolved:
        any_missing = any_missing | col.isNull()
    return Rule("orphan_key", any_missing, F.concat(F.lit("no dimension row for: "), missing))


def reject_outside_calendar(df: DataFrame, date_keys: Sequence[str], first_key: int, last_key: int,
                            source_table: str, source_id: Column) -> tuple[DataFrame, DataFrame]:
    """Reject rows with a non-NULL date key outside [first_key, last_key]."""
    return quarantine(df, [outside_calendar_rule(date_keys, first_key, last_key)], source_table, source_id)


def outside_calendar_rule(date_keys: Sequence[str], first_key: int, last_key: int) -> Rule:
    """Fails when any non-NULL date key falls outside [first_key, last_key]."""
    outside = F.lit(False)
    for k in date_keys:
        outside = outside | (F.col(k).isNotNull() & ~F.col(k).between(first_key, last_key))
    return Rule("date_not_in_dim", outside, "date outside dim_date range")


def empty_rejects(spark) -> DataFrame:
    return spark.createDataFrame([], REJECT_DDL)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
