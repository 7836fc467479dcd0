"""Licence notices in documents, found by a trained paragraph classifier and confirmed against templates.

A logistic regression over the words and pairs of words of notices tells licence families from other passages.  It learns
from the templates below and from all passages of the corpus that don't speak of rights.  A passage that reads
like a notice but fits no family well enough is ``unknown``.  Long paragraphs are read in overlapping passages, so a
notice counts for as much in them as on a line of its own.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.tables import RunTables

PLAIN_WEIGHT = 100.0  # of all passages without notice together, when each template weighs 1

STEP_WORDS = 20  # a passage has twice as many words and starts so many after the one before it

#: What lines that hold a notice or a part of one speak of, besides lines that don't.
SPEAKS_OF_RIGHTS = "licen[sc]|copyright|rights|permission|redistribut"

#: Usual notices of each family.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    "BSD": ("Released under the BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    "CC-BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."),
    "MIT": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Released under the Mozilla Public License."),
}
#: Notices of no family.
OTHER = ("All rights reserved.", "Licensed under the terms of the vendor's licence agreement.", "Released under a custom license.", "This work is licensed under its own license.")


def passages(docs: DataFrame) -> DataFrame:
    """row (a number for each row of ``docs``), doc_id, paragraph (a line's number from 0), passage (its number in the line)
    and text of every passage, and whether its line speaks of rights.

    A line of up to 2 * STEP_WORDS words is one passage; lines without letter or digit have none.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = rows.select("row", "doc_id", F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("paragraph", "line"))
    pieces = F.regexp_extract_all("line", F.lit(rf"(?:[\p{{L}}\p{{N}}]++[^\p{{L}}\p{{N}}]*+){{1,{STEP_WORDS}}}"), F.lit(0))
    cut = lines.select("row", "doc_id", "paragraph", "line", pieces.alias("pieces")).where(F.size("pieces") > 0)
    pairs = F.zip_with(F.slice("pieces", 1, F.size("pieces") - 1), F.slice("pieces", 2, F.size("pieces") - 1), lambda a, b: F.concat(a, b))
    cut = cut.withColumn("of_rights", F.lower("line").rlike(SPEAKS_OF_RIGHTS))
    return cut.select("row", "doc_id", "paragraph", "of_rights", F.posexplode(F.when(F.size("pieces") <= 2, F.array("line")).otherwise(pairs)).alias("passage", "text"))


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""))


def _vocabulary(notices: Sequence[str]) -> list[str]:
    """Words and pairs of words of the notices, but for those of stop words alone."""
    stop, terms = set(StopWordsRemover.loadDefaultStopWords("english")), set()
    for notice in notices:
        words = re.findall(r"[^\W_]+", notice.lower())
        terms |= {w for w in words if w not in stop} | {f"{a} {b}" for a, b in zip(words, words[1:]) if not {a, b} <= stop}
    return sorted(terms)


def with_terms(rows: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add the terms of the vocabulary that ``text`` has, words before pairs, each once and in order."""
    known = [F.array(*[F.lit(t) for t in vocabulary if (" " in t) == pair]) for pair in (False, True)]
    rows = rows.withColumn("words", F.split(F.lower("text"), r"[^\p{L}\p{N}]+")).withColumn("terms", F.array_sort(F.array_intersect("words", known[0])))
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    # Each pair has a word that is a term too, so most texts need no look at their pairs.
    more = F.concat("terms", F.array_sort(F.array_intersect(pairs, known[1])))
    return rows.withColumn("terms", F.when(F.size("terms") > 0, more).otherwise(F.col("terms"))).drop("words")


@dataclass
class LicenceModel:
    families: list[str]
    steps: PipelineModel
    limit: float
    templates: Mapping[str, Sequence[str]]

    def find(self, docs: DataFrame, confirmed: float = 0.8) -> DataFrame:
        """Notices in ``docs`` (doc_id, text): doc_id, paragraph, licence, probability, similarity and text (of the passage).

        ``similarity`` is the share of a template's words that the paragraph has, for the best template of the family; below
        ``confirmed`` the licence is ``unknown``.  Of overlapping passages only the surest gives a row, so a line has one for each notice.  Documents without
        notice, null and empty texts give no row.
        """
        chances = vector_to_array("probability")
        # Without any term a passage is plain.
        likely = with_terms(passages(docs), self.steps.stages[0].vocabulary).where(F.size("terms") > 0)
        found = self.steps.transform(likely).select("row", "doc_id", "paragraph", "passage", "text", chances.alias("chances"))
        # The last two classes are notices of no family and other passages.
        found = found.where(1 - F.element_at("chances", -1) > self.limit)
        best = F.array_max(F.slice("chances", 1, len(self.families)))
        words, shares = _words(F.col("text")), []
        for name in self.families:
            own = [_words(F.lit(t)) for t in self.templates[name]]
            shares.append(F.greatest(*[F.size(F.array_intersect(o, words)) / F.size(o) for o in own], F.lit(0.0)))
        found = found.withColumn("probability", best).withColumn("family", F.array_position("chances", best).cast("int")).withColumn("shares", F.array(*shares))
        found = found.withColumn("similarity", F.element_at("shares", F.col("family")))
        sure = (F.col("similarity") >= confirmed) & (F.col("probability") >= F.element_at("chances", -2))
        name = F.element_at(F.array(*map(F.lit, self.families)), F.col("family"))
        found = found.withColumn("licence", F.when(sure, name).otherwise(F.lit("unknown")))
        return _one_for_each_notice(found).select("doc_id", "paragraph", "licence", "probability", "similarity", "text")


def _one_for_each_notice(found: DataFrame) -> DataFrame:
    """Leave out passages whose notice an overlapping passage shows better.

    That one must be surer and have as much of the family's templates; else the two hold different notices.
    """
    line = Window.partitionBy("row", "paragraph").orderBy("passage")
    rank = F.struct((F.col("licence") != "unknown").alias("known"), "similarity", "probability", (-F.col("passage")).alias("earlier"))
    found = found.withColumn("rank", rank)
    near = F.struct("rank", "shares", "passage")
    found = found.withColumn("before", F.lag(near).over(line)).withColumn("after", F.lead(near).over(line))
    for side in ("before", "after"):
        other = F.col(side)
        better = (F.abs(other["passage"] - F.col("passage")) == 1) & (other["rank"] > F.col("rank")) & (F.element_at(other["shares"], F.col("family")) >= F.col("similarity"))
        found = found.where(~F.coalesce(better, F.lit(False)))
    return found


def learn_licences(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES) -> LicenceModel:
    """Learn from the templates and from all passages of ``docs`` (doc_id, text).

    Passages of lines that speak of licences or rights are not taken as plain ones.  Those with the same terms are learned
    from as one row with their number as weight.  The limit for calling a passage a notice is such that at most one in a
    thousand plain passages exceeds it.
    """
    spark, tables = docs.sparkSession, RunTables(docs.sparkSession, "licences")
    families = sorted(templates)
    notices = [(text, float(i)) for i, name in enumerate(families) for text in templates[name]] + [(text, float(len(families))) for text in OTHER]
    vocabulary = _vocabulary([text for text, _ in notices])
    plain = with_terms(passages(docs).where(~F.col("of_rights")).select("text"), vocabulary)
    plain = tables.keep(plain.groupBy("terms").agg(F.count("*").alias("n")))
    # A passage without any term is plain, also if there are no documents.
    plain = plain.union(spark.createDataFrame([([], 1)], plain.schema))
    total = plain.agg(F.sum("n")).first()[0]
    rows = with_terms(spark.createDataFrame(notices, "text string, label double"), vocabulary).select("terms", "label", F.lit(1.0).alias("weight"))
    rows = rows.union(plain.select("terms", F.lit(float(len(families) + 1)), F.col("n") * (PLAIN_WEIGHT / total)))
    terms = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features")
    terms.setBinary(True).setMinTF(1.0)
    fitted = LogisticRegression(maxIter=50, regParam=1e-3, weightCol="weight", family="multinomial").fit(terms.transform(rows))
    steps = PipelineModel([terms, fitted])
    # Rounded up, the chances are so few that their counts fit one row.
    chance = F.ceil((1 - F.element_at(vector_to_array("probability"), -1)) * 10_000) / 10_000
    limit = steps.transform(plain).groupBy(chance.alias("notice")).agg(F.sum("n").alias("n")).agg(F.percentile("notice", 0.999, F.col("n"))).first()[0]
    return LicenceModel(families, steps, max(0.5, float(limit)), templates)
