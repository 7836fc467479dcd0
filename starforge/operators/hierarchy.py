"""Flattening a parent-link hierarchy into fixed levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_text
from ..session import shared_root

STEPS_PER_PASS = 16


def _climb(paths: DataFrame, nodes: DataFrame, steps: int) -> DataFrame:
    """Extend every open path by up to ``steps`` parent links, all in one plan."""
    for _ in range(steps):
        step = nodes.select(F.col("id").alias("_nid"), F.col("parent").alias("_npar"), F.col("name").alias("_nname"))
        joined = paths.join(step, (paths["next_id"] == step["_nid"]) & ~F.array_contains(paths["visited"], step["_nid"]),
                            "left")
        found = F.col("_nid").isNotNull()
        paths = joined.select(
            "category_id",
            F.when(found, F.col("_npar")).alias("next_id"),
            F.when(found, F.concat("names", F.array("_nname"))).otherwise(F.col("names")).alias("names"),
            F.when(found, F.concat("visited", F.array("_nid"))).otherwise(F.col("visited")).alias("visited"),
        )
    return paths


def flatten_hierarchy(spark: SparkSession, nodes: DataFrame, levels: int = 3, pad: str = "N/A",
                      id_col: str = "id", parent_col: str = "parent_category_id",
                      name_col: str = "name") -> DataFrame:
    """Walk each node's parent links to the root and keep the top ``levels`` names.

    The walk stops before a NULL parent, a parent absent from the table, or a
    node already on the path (cycles and self-loops).  Levels count from the
    root, so a deeper path loses its lower levels.

    Each pass unrolls a fixed number of parent steps as left joins of the
    open paths with the node table in one plan (Spark broadcasts the node
    table at run time when its measured size allows, and shuffles otherwise).
    A pass is checkpointed to the shared folder; a path still open after it
    is continued by another pass, so any depth is handled exactly.

    Output: category_id, level1..levelN, depth.
    """
    prepared = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"),
                            normalize_text(name_col).alias("name"))
    paths = prepared.select(F.col("id").alias("category_id"), F.col("parent").alias("next_id"),
                            F.array("name").alias("names"), F.array("id").alias("visited"))
    shared_root(spark)
    while True:
        # Materialise each pass in the shared checkpoint folder: later passes and
        # every consumer then read a short plan instead of re-planning the climb.
        paths = _climb(paths, prepared, STEPS_PER_PASS).checkpoint()
        still_open = paths.join(prepared.select(F.col("id").alias("_nid")),
                                (paths["next_id"] == F.col("_nid")) & ~F.array_contains(paths["visited"], F.col("_nid")),
                                "left_semi")
        if still_open.isEmpty():
            break
    root_first = F.reverse(F.col("names"))
    return paths.select(
        "category_id",
        *[F.coalesce(F.get(root_first, i), F.lit(pad)).alias(f"level{i + 1}") for i in range(levels)],
        F.size("names").cast("int").alias("depth"),
    )


def attach_levels(df: DataFrame, flat: DataFrame, key: str, levels: int = 3, pad: str = "N/A",
                  prefix: str = "category_level") -> DataFrame:
    """Add the flattened level names of ``key``; an unknown node gets ``pad`` on every level."""
    right = flat.select(F.col("category_id").alias("_cid"),
                        *[F.col(f"level{i + 1}").alias(f"_l{i + 1}") for i in range(levels)])
    out = df.join(right, df[key] == right["_cid"], "left")
    return out.select(*df.columns, *[F.coalesce(F.col(f"_l{i + 1}"), F.lit(pad)).alias(f"{prefix}{i + 1}")
                                      for i in range(levels)])
