"""Sampling documents so that sources, languages and topics reach target shares of the tokens.

Iterative proportional fitting: the token weights of all combinations of source, language and topic are scaled
to the targets of one column after the other until all hold at once.  Each document then stays with a
probability that follows from the weight of its combination.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.tables import RunTables

BYTES_PER_TOKEN = 4  # by which the length of a text is turned into tokens

#: Topics and what marks them, tried in this order.  Looking ahead for the first character passes quickly over most of a text.
TOPICS = {
    "licence": r"(?i)(?=[lac(])(?:licen[sc]ed? (under|agreement)|all rights reserved|copyright|\(c\) [0-9]{4})",
    "table": r" \| [^|\n]{1,80} \| ",
    "contact": r"(?=[@+])(?:(?<=[A-Za-z0-9._-])@[A-Za-z0-9-]+\.[a-z]|\+[0-9]{1,3} ?\(?[0-9]{3})",
}


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """The first topic whose pattern a text holds, else ``prose``; null and empty texts are ``prose`` too."""
    out = F.lit("prose")
    for name, pattern in reversed(topics.items()):
        out = F.when(text.rlike(pattern), F.lit(name)).otherwise(out)
    return out


def _scaled(cells: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    """Weights multiplied so that the values of one column get their target shares."""
    now = cells.groupBy(column).agg(F.sum("weight").alias("_now")).join(targets, column)
    return cells.join(now.select(column, (F.col("target") / F.col("_now")).alias("_by")), column).withColumn("weight", F.col("weight") * F.col("_by")).drop("_by")


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tables: RunTables, error: float = 1e-4, rounds: int = 50) -> DataFrame:
    """Fit the column ``weight`` of ``cells`` to target shares (value column, ``target``) of each named column.

    Stops when no share is off by more than ``error``, or after ``rounds`` where combinations that don't exist keep the
    targets from holding at once; the last weights are then the nearest found.
    """
    fitted = tables.keep(cells)
    for _ in range(rounds):
        step = fitted
        for column, shares in targets.items():
            step = _scaled(step, column, shares)
        last, fitted = fitted, tables.keep(step)
        tables.drop(last)
        off = [fitted.groupBy(c).agg(F.sum("weight").alias("now")).join(t, c).select(F.abs(F.col("now") - F.col("target")).alias("off")) for c, t in targets.items()]
        worst = off[0]
        for other in off[1:]:
            worst = worst.union(other)
        if (worst.agg(F.max("off")).first()[0] or 0.0) <= error:
            break
    return fitted


def _budget_scale(cells: DataFrame, share: float) -> float:
    """The factor at which min(1, factor * weight / tokens) keeps ``share`` of all tokens."""
    rate = F.col("weight") / F.col("tokens")
    low, high, total = cells.agg(F.min(1 / rate), F.max(1 / rate), F.sum("tokens")).first()
    if not total:
        return 0.0
    low = low * min(share, 1.0) * 0.5
    for _ in range(3):
        steps = [low * (high / low) ** (k / 32) for k in range(33)]
        kept = cells.agg(*[F.sum(F.least(F.lit(1.0), rate * s) * F.col("tokens")).alias(f"k{k}") for k, s in enumerate(steps)]).first()
        above = next((k for k, n in enumerate(kept) if n >= share * total), 32)
        low, high = steps[max(0, above - 1)], steps[above]
    return high


def mix_documents(docs: DataFrame, share: float = 1 / 3, flatten: float = 0.7, targets: Mapping[str, DataFrame] | None = None, seed: int = 11) -> DataFrame:
    """Keep ``share`` of the tokens of ``docs`` so that sources, languages and topics have their target shares.

    docs needs ``doc_id``, ``text``, ``source`` and ``lang``.  ``targets`` has for each of source, lang and topic the shares
    (that column and ``target``) that should hold; by default a value's share is its share of the tokens to the power
    ``flatten``, made to sum to 1, which lifts rare values.  Returns the documents that stay as a struct ``doc`` of all their
    columns, with topic, n_tokens and probability.  The draw is a hash of id and text, so repeated runs keep the same
    documents and repeated rows share their fate.  Null counts as a value of its own; an empty text has one token.
    Where a combination has fewer tokens than its weight asks for, all its documents stay.
    """
    tables = RunTables(docs.sparkSession, "mix")
    value = lambda c: F.coalesce(docs[c].cast("string"), F.lit("\0null"))
    tokens = F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(docs["text"].cast("string")), F.lit(0)) / BYTES_PER_TOKEN)).cast("long")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), value("source").alias("source"), value("lang").alias("lang"),
                       topic_of(F.coalesce(docs["text"].cast("string"), F.lit(""))).alias("topic"), tokens.alias("n_tokens"))
    columns = ["source", "lang", "topic"]
    counted = tables.keep(rows.groupBy(columns).agg(F.sum("n_tokens").alias("tokens")))
    total = counted.agg(F.sum("tokens")).first()[0] or 1
    if targets is None:
        targets = {}
        for c in columns:
            powers = counted.groupBy(c).agg(F.pow(F.sum("tokens") / total, F.lit(flatten)).alias("target"))
            whole = powers.agg(F.sum("target")).first()[0] or 1.0
            targets[c] = tables.keep(powers.withColumn("target", F.col("target") / whole))
    cells = rake(counted.withColumn("weight", F.col("tokens") / total), targets, tables)
    scale = _budget_scale(cells, share)
    chances = cells.select(*columns, F.least(F.lit(1.0), F.col("weight") / F.col("tokens") * scale).alias("probability"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc.doc_id"), F.col("doc.text")), F.lit(1 << 40)) / float(1 << 40)
    return rows.join(chances, columns).where(draw < F.col("probability")).select("doc", "topic", "n_tokens", "probability")
