"""Toxicity of texts by gradient-boosted trees over a few dense features, with calibrated scores.

The features are densities of words from lexicons, how near they stand to a second person, and rates of capitals,
punctuation and disguised words.  One lexicon is learned from the labelled texts, the others are given.  The learned
one holds whole words and stems, the first bytes of words, so it also covers forms that no labelled text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.hashing import PASS_BYTES, passes, prefix_hashes, stretch_hashes, text_bytes
from starforge.llm.shingles import LOWER, word_places
from starforge.llm.tables import RunTables

LABELLED_TEXTS = 50_000  # labelled texts, about, that are learned from; a bound on training, not on scoring
LEARNED_WORDS = 1_000
NEAR_WORDS = 5
STEM_BYTES = 4, 5, 6

INSULTS = "idiot idiots moron morons stupid dumb loser losers clown scum trash garbage worthless pathetic fool imbecile idiota imbécil estúpido imbécile crétin dumm dummkopf trottel"
THREATS = "kill die hurt destroy hate shut töten sterben hasse tuer mourir matar morir odio"
SECOND_PERSON = "you your yours youre yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti tus usted ustedes"

#: ASCII characters other than letters separate words here; digits and signs within a word show in their own feature.
BETWEEN_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_DISGUISE = np.array([chr(b) in "0123456789@$*#!" for b in range(256)])

FEATURES = ("learned", "learned_count", "insults", "threats", "near_second_person", "second_person", "capitals", "exclamations", "questions", "disguised", "words")


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of hashes for each word, of the word and of its stems, and the n+1 offsets of each text's words."""
    first, last, at = word_places(data, offsets, BETWEEN_LETTERS)
    prefix = prefix_hashes(LOWER[data])
    return np.column_stack([stretch_hashes(prefix, first, last), *(stretch_hashes(prefix, first, np.minimum(last, first + n)) for n in STEM_BYTES)]), at


def _lexicon(words: str) -> np.ndarray:
    return np.unique(_words(*text_bytes(pa.array([words])))[0][:, 0])


def _among(hashes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    if not len(lexicon):
        return np.zeros(len(hashes), dtype=bool)
    return lexicon[np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)] == hashes


def features(texts: pa.Array, learned: np.ndarray) -> np.ndarray:
    """One row of FEATURES for each text; all zero for null and empty ones."""
    lexicons = learned, _lexicon(INSULTS), _lexicon(THREATS), _lexicon(SECOND_PERSON)
    out = [np.zeros((0, len(FEATURES)))]
    table = pa.record_batch([texts], ["text"])
    for _, data, offsets in passes([table], "text", PASS_BYTES):
        forms, at = _words(data, offsets)
        hashes = forms[:, 0]
        total = lambda marks, ends: np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[ends])
        words, size = np.maximum(1, np.diff(at)), np.maximum(1, np.diff(offsets))
        learned_ = _among(forms.reshape(-1), learned).reshape(forms.shape).any(axis=1)
        insults, threats, person = (_among(hashes, x) for x in lexicons[1:])
        text = np.repeat(np.arange(len(words)), np.diff(at))
        bad, near = learned_ | insults, np.zeros(len(hashes), dtype=bool)
        for step in range(1, NEAR_WORDS + 1):
            same = text[step:] == text[:-step]
            near[step:] |= bad[step:] & person[:-step] & same
            near[:-step] |= bad[:-step] & person[step:] & same
        letter = _LETTER[data]
        within = np.zeros(len(data), dtype=bool)  # a digit or sign between two letters
        within[1:-1] = _DISGUISE[data[1:-1]] & letter[:-2] & letter[2:]
        letters = np.maximum(1, total(letter, offsets))
        out.append(np.column_stack([
            total(learned_, at) / words, np.log1p(total(learned_, at)), total(insults, at) / words, total(threats, at) / words, total(near, at) / words,
            total(person, at) / words, total(_UPPER[data], offsets) / letters, total(data == ord("!"), offsets) / size, total(data == ord("?"), offsets) / size,
            total(within, offsets) / words, np.log1p(np.diff(at))]))
    return np.concatenate(out)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label every word and stem stands."""
    for batch, data, offsets in passes(batches, "text", 8 * PASS_BYTES):
        forms, at = _words(data, offsets)
        hashes, text = forms.reshape(-1), np.repeat(np.arange(batch.num_rows), np.diff(at) * forms.shape[1])
        order = np.lexsort((text, hashes))
        hashes, text = hashes[order], text[order]
        once = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])))[: len(hashes)]
        words, which = np.unique(hashes[once], return_inverse=True)
        toxic = batch.column("toxic").to_numpy()[text[once]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(np.bincount(which, weights=toxic, minlength=len(words)).astype(np.int64)), pa.array(np.bincount(which, minlength=len(words)))],
            ["word", "toxic", "n"])


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    trees: object | None
    curve: tuple[list[float], list[float]] | None
    usual: float

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with a column ``score``: the calibrated chance of label 1, for empty and null texts too."""
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.usual))
        raw = self.trees.transform(docs.withColumn("features", array_to_vector(_features_of(F.col(text), self.lexicon))))
        chance = vector_to_array("probability")[1]
        return raw.withColumn("score", _calibrated(chance, *self.curve)).drop("features", "rawPrediction", "probability", "prediction")


def _features_of(text: Column, lexicon: np.ndarray) -> Column:
    def rows(texts: pa.Array) -> pa.Array:
        found = features(texts, lexicon)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(FEATURES)), pa.array(found.reshape(-1)))
    return F.arrow_udf(rows, "array<double>")(text.cast("string"))


def _calibrated(value: Column, bounds: list[float], scores: list[float]) -> Column:
    """The piecewise linear curve through (bounds, scores), flat beyond its ends."""
    xs, ys = F.array(*map(F.lit, bounds)), F.array(*map(F.lit, scores))
    at = F.size(F.filter(xs, lambda x: x <= value))  # bounds that the value reaches
    left, right = F.greatest(at, F.lit(1)), F.least(at + 1, F.lit(len(bounds)))
    x0, x1, y0, y1 = F.element_at(xs, left), F.element_at(xs, right), F.element_at(ys, left), F.element_at(ys, right)
    part = F.when(x1 > x0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), (value - x0) / (x1 - x0)))).otherwise(0.0)
    return y0 + (y1 - y0) * part


def learn_toxicity(docs: DataFrame, labels: DataFrame, trees: int = 20, depth: int = 4) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) whose ids ``labels`` (doc_id, toxic) has; half of them set the calibration.

    Null labels are left out; an id with several labels counts as toxic if one says so.  Without texts of both labels
    the model gives every text the share of toxic ones, or 0.
    """
    tables = RunTables(docs.sparkSession, "toxicity")
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, LABELLED_TEXTS / max(1, known.count()))
    draw = lambda salt, parts: F.pmod(F.xxhash64(F.lit(salt), "doc_id"), F.lit(parts))
    chosen = F.broadcast(known.where(draw(1, 1_000_000) < int(share * 1_000_000)))  # bounded by LABELLED_TEXTS
    sample = tables.keep(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id"))
    n, toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not n or toxic in (0, n):
        return ToxicityModel(np.zeros(0, dtype=np.uint64), None, None, float(toxic / n) if n else 0.0)

    words = sample.where(draw(2, 2) == 0).select("text", "toxic").mapInArrow(_count_words, "word long, toxic long, n long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    usual = toxic / n
    surplus = (F.col("toxic") - F.col("n") * usual) / F.sqrt(F.col("n") * usual * (1 - usual))  # in standard deviations
    telling = words.where("toxic >= 5 and toxic >= 0.8 * n").withColumn("surplus", surplus).where("surplus > 5")
    lexicon = np.sort(np.array([r["word"] for r in telling.orderBy(F.desc("surplus"), "word").limit(LEARNED_WORDS).collect()], dtype=np.int64).view(np.uint64))

    prepared = sample.select("doc_id", "toxic", _features_of(F.col("text"), lexicon).alias("values"))
    prepared = tables.keep(prepared).withColumn("features", array_to_vector("values"))
    boosted = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=depth, maxBins=64, minInstancesPerNode=max(1, min(20, n // 200)), seed=5)
    boosted = boosted.fit(prepared.where(draw(2, 2) == 0))
    checked = boosted.transform(prepared.where(draw(2, 2) == 1)).select(F.col("toxic").cast("double").alias("label"), vector_to_array("probability")[1].alias("chance"))
    if checked.select("label").distinct().count() < 2:
        curve = [0.0, 1.0], [0.0, 1.0]
    else:
        fitted = IsotonicRegression(featuresCol="chance").fit(checked)
        curve = fitted.boundaries.toArray().tolist(), fitted.predictions.toArray().tolist()
    return ToxicityModel(lexicon, boosted, curve, usual)
