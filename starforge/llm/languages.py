"""Language identification with character models and interpolated Kneser-Ney smoothing.

One model for each language gives the chance of a character after the three before it.  A text belongs to the
language with the lowest cross-entropy per character.  The n-grams of all languages lie in one array sorted by
hash, with a row of log-probabilities for each language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.hashing import PASS_BYTES, mix, text_bytes
from starforge.llm.tables import RunTables

TOP_BITS = 20
UNSEEN = 1e-5  # chance of a character that no text of a language has

_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)])
BEYOND = 0xD800  # stands for all letters beyond 16 bits
_LETTER[BEYOND] = True
_LETTER_BEYOND = np.array([chr(c).isalpha() for c in range(1 << 16, 1 << 18)])  # further on there are no letters

Batches = Iterator[pa.RecordBatch]


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of four characters for each character of texts laid end to end, the n+1 offsets of each text's codes, and
    its number of letters.

    Letters count in lower case; all other characters between two letters are one blank, and so is what precedes a text.
    """
    raw = data.tobytes().decode("utf-8")
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]  # in characters
    low = raw.lower()
    if len(low) != len(raw):  # a few capitals turn into two characters
        low = "".join(c if len(c.lower()) != 1 else c.lower() for c in raw)
    chars = np.frombuffer(low.encode("utf-32-le"), dtype=np.uint32)
    high = np.flatnonzero(chars >= 1 << 16)
    chars = chars.astype(np.uint64)
    if len(high):
        beyond = np.minimum(chars[high].astype(np.int64) - (1 << 16), len(_LETTER_BEYOND) - 1)
        chars[high] = np.where(_LETTER_BEYOND[beyond], BEYOND, 32)
    letter = _LETTER[chars.astype(np.int64)]
    after = np.concatenate(([False], letter[:-1]))
    after[starts[:-1][starts[:-1] < len(after)]] = False
    keep = letter | after
    kept = np.concatenate(([0], np.cumsum(keep)))[starts]
    letters = np.diff(np.concatenate(([0], np.cumsum(letter)))[starts])
    chars = np.where(letter, chars, 32)[keep]
    place = np.arange(len(chars)) - np.repeat(kept[:-1], np.diff(kept))
    codes = chars.copy()
    for back in (1, 2, 3):
        before = np.full(len(chars), 32, dtype=np.uint64)
        before[back:] = np.where(place[back:] >= back, chars[: len(chars) - back], 32)
        codes |= before << np.uint64(16 * back)
    return codes, kept, letters


def _slices(texts: pa.Array, size: int = PASS_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _count(batches: Batches) -> Batches:
    """Frequency of each code in each language, summed up within a task."""
    total: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def add(lang: str, codes: np.ndarray, counts: np.ndarray) -> None:
        if lang in total:
            codes, counts = np.concatenate([total[lang][0], codes]), np.concatenate([total[lang][1], counts])
        codes, at = np.unique(codes, return_inverse=True)
        total[lang] = codes, np.bincount(at, weights=counts).astype(np.int64)

    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for begin, end, data, offsets in _slices(batch.column("text")):
            codes, at, _ = grams(data, offsets)
            own = langs[begin:end]
            for lang in set(own.tolist()):
                chosen = codes[np.repeat(own == lang, np.diff(at))]
                if len(chosen):
                    add(lang, *np.unique(chosen, return_counts=True))
    for lang, (codes, counts) in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes)), pa.array(codes.view(np.int64)), pa.array(counts)], ["lang", "code", "n"])


class KneserNey:
    """The model of one language, from its codes of four characters and their counts."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.orders = []
        for order in (4, 3, 2, 1):
            if order < 4:  # a shorter n-gram counts once for each character that precedes it
                codes, counts = np.unique(codes & np.uint64((1 << 16 * order) - 1), return_counts=True)
            rank = np.argsort(codes)
            codes, counts = codes[rank], counts[rank].astype(np.float64)
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, at = np.unique(codes >> np.uint64(16), return_inverse=True)
            sums = np.bincount(at, weights=counts)
            self.orders.append((codes, np.maximum(counts - discount, 0) / sums[at], contexts, discount * np.bincount(at) / sums))

    @staticmethod
    def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], default)

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """Log chance of the last character of each code after the others."""
        chance = np.full(len(codes), UNSEEN)
        for order, (own, shares, contexts, rest) in zip((1, 2, 3, 4), reversed(self.orders), strict=True):
            short = codes & np.uint64((1 << 16 * order) - 1) if order < 4 else codes
            chance = self._find(own, shares, short, 0.0) + self._find(contexts, rest, short >> np.uint64(16), 1.0) * chance
        return np.log(np.maximum(chance, 1e-12))


class LanguageModels:
    """Models of several languages and the limits of cross-entropy beyond which a text is in none of them."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.langs = sorted(counts)
        if not counts:
            return
        self.models = [KneserNey(*counts[lang]) for lang in self.langs]
        codes = np.unique(np.concatenate([counts[lang][0] for lang in self.langs]))
        codes = codes[np.argsort(mix(codes))]
        self.hashes = mix(codes)
        self.logs = np.stack([m.log_probability(codes) for m in self.models]).astype(np.float32)
        self.first = np.minimum(np.searchsorted(self.hashes, np.arange(1 << TOP_BITS, dtype=np.uint64) << np.uint64(64 - TOP_BITS)), len(codes) - 1).astype(np.int32)
        self.usual = np.zeros(len(self.langs))
        self.spread = np.full((len(self.langs), 2), np.inf)

    def entropies(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cross-entropy of each text in each language, its characters and letters."""
        codes, at, letters = grams(data, offsets)
        hashes = mix(codes)
        spot = self.first[(hashes >> np.uint64(64 - TOP_BITS)).astype(np.int64)].astype(np.int64)
        rest = np.flatnonzero(self.hashes[spot] != hashes)
        spot[rest] = np.minimum(np.searchsorted(self.hashes, hashes[rest]), len(self.hashes) - 1)
        new = rest[self.hashes[spot[rest]] != hashes[rest]]
        size = np.diff(at)
        filled = np.flatnonzero(size)
        out = np.zeros((len(size), len(self.langs)))
        for k, model in enumerate(self.models if len(filled) else []):
            logs = self.logs[k][spot]
            logs[new] = model.log_probability(codes[new])
            out[filled, k] = -np.add.reduceat(logs, at[:-1][filled], dtype=np.float64) / size[filled]
        return out, size, letters

    def predict(self, texts: pa.Array) -> pa.Array:
        """Language, score and whether the text is rejected, for each text."""
        if not self.langs:
            none = np.zeros(len(texts))
            return pa.StructArray.from_arrays([pa.array(["und"] * len(texts), pa.string()), pa.array(none), pa.array(none > 0)], ["lang", "score", "rejected"])
        langs, scores, rejected = [], [], []
        for _, _, data, offsets in _slices(texts):
            entropy, size, letters = self.entropies(data, offsets)
            best = np.argmin(entropy, axis=1)
            least = entropy[np.arange(len(best)), best]
            # Neighbouring characters depend on each other: a long text is no surer than one of 100 characters.
            score = 1 / np.exp(-(entropy - least[:, None]) * np.minimum(size, 100)[:, None]).sum(axis=1)
            limit = self.usual[best] + 8 * np.sqrt(self.spread[best, 0] + self.spread[best, 1] / np.maximum(size, 1))
            langs += [self.langs[b] if n else "und" for b, n in zip(best.tolist(), letters.tolist(), strict=True)]
            scores.append(np.where(letters > 0, score, 0.0))
            rejected.append((letters == 0) | (least > limit))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)])), pa.array(np.concatenate([*rejected, np.zeros(0, dtype=bool)]))],
            ["lang", "score", "rejected"])

    def calibrate(self, measured: DataFrame) -> None:
        """Set each language's limits from ``measured`` (lang, own, size): cross-entropies of texts in their own language.

        The variance of a text's cross-entropy is a part that stays and one that falls with its length.
        """
        middle = measured.groupBy("lang").agg(F.percentile_approx("own", 0.5).alias("usual"), F.percentile_approx("size", 0.5).alias("middle"))
        off = F.least(F.pow(F.col("own") - F.col("usual"), F.lit(2)), F.lit(4.0))
        limits = measured.join(F.broadcast(middle), "lang").groupBy("lang", "usual").agg(  # a row for each language
            F.count("own").alias("texts"), F.avg(F.when(F.col("size") >= F.col("middle"), off)).alias("stays"),
            F.avg(off * F.col("size")).alias("whole"), F.avg("size").alias("size"))
        for r in limits.collect():
            if r["texts"] > 1:
                k = self.langs.index(r["lang"])
                self.usual[k] = r["usual"]
                self.spread[k] = r["stays"] + 1e-3, max(0.0, r["whole"] - r["stays"] * r["size"]) + 1.0


def learn_languages(labelled: DataFrame) -> LanguageModels:
    """Learn from the texts of ``labelled`` (text, lang); rows without text or language are left out.

    The models hold every n-gram of these texts, so they grow with the number of different ones and must fit a worker.  All
    texts also set the limits for rejection.  With nothing to learn from, every text is ``und`` and none is rejected.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counted = rows.mapInArrow(_count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    found = counted.toArrow().combine_chunks()
    if not found.num_rows:
        return LanguageModels({})
    codes, n = found["code"].to_numpy().view(np.uint64), found["n"].to_numpy()
    names = found["lang"].combine_chunks().dictionary_encode()
    which = names.indices.to_numpy()
    models = LanguageModels({lang: (codes[which == k], n[which == k]) for k, lang in enumerate(names.dictionary.to_pylist())})

    def measure(batches: Batches) -> Batches:
        known = {lang: k for k, lang in enumerate(models.langs)}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for begin, end, data, offsets in _slices(batch.column("text")):
                entropy, size, _ = models.entropies(data, offsets)
                filled = np.flatnonzero(size)  # their languages have n-grams, so all are known
                own = [langs[begin + i] for i in filled.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array(entropy[filled, [known[lang] for lang in own]], pa.float64()), pa.array(size[filled])], ["lang", "own", "size"])

    tables = RunTables(labelled.sparkSession, "languages")
    measured = tables.keep(rows.mapInArrow(measure, "lang string, own double, size long"))
    models.calibrate(measured)
    tables.drop(measured)
    return models


def language_of(text: Column, models: LanguageModels) -> Column:
    """A struct for each text: lang (``und`` for null and texts without letters), score (0 to 1) and rejected (true also
    where the text is far less likely than the language's own texts are)."""
    predict: Callable[[pa.Array], pa.Array] = models.predict
    return F.arrow_udf(lambda texts: predict(texts), "lang string, score double, rejected boolean")(text.cast("string"))
