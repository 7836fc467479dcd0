"""Similar documents, repeated passages and near vectors against brute force on small invented rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from starforge.llm import repeats, set_join, vectors
from starforge.llm.tables import RunTables

SCHEMA = "doc_id long, text string, set_id string, n_shingles string"  # the last two clash with names used inside


def smallest(links: list[tuple[int, int]], n: int) -> list[int]:
    top = list(range(n))
    for _ in range(n):
        for a, b in links:
            top[a] = top[b] = min(top[a], top[b])
    return top


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: near copies, exact copies, repeated passages and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows: list[tuple[int | None, str | None]] = []
    passage = " ".join(rng.choices(words, k=60))
    for group in range(8):
        base = rng.choices(words, k=rng.choice([7, 40, 120]))
        for _ in range(6):
            own = [rng.choice(words) if rng.random() < 0.02 else w for w in base]
            rows.append((len(rows) + 10, " ".join(own) + (" " + passage if group % 3 == 0 else "")))
    rows += [(5, "One two"), (6, "one  TWO\n"), (7, None), (8, ""), (9, " \t"), (None, rows[0][1]), (10, rows[0][1]), (10, "a b c d e f"), (3, "x" * 900), (4, "é" * 150)]
    return rows


def test_similar_documents(spark, texts):
    sets = []
    for _, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    top = smallest(links, len(sets))
    want = Counter((doc, len(own), min((texts[j][0] for j in range(len(sets)) if top[j] == top[i] and texts[j][0] is not None), default=None))
                   for i, ((doc, _), own) in enumerate(zip(texts, sets, strict=True)))
    docs = spark.createDataFrame([(*row, "x", "y") for row in texts], SCHEMA)
    got = set_join.similar_documents(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == want
    kept = set_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} >= {c for _, n, c in want if n}
    assert set_join.similar_documents(docs.limit(0)).count() == 0


def test_large_group_is_one_component(spark):
    base = [f"v{i}" for i in range(100)]
    rows = [(i, " ".join([*base[: i % 97], f"edit{i}", *base[i % 97 + 1 :]]), "", "") for i in range(300)]
    found = set_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["component_id"] for r in found} == {0} and len(found) == 300


@pytest.mark.parametrize("group_rows", [repeats.GROUP_ROWS, 2])
def test_repeated_passages(spark, texts, monkeypatch, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    raw = [(text or "").encode() for _, text in texts]
    seen = Counter(t[i : i + 200] for t in raw for i in range(len(t) - 199))
    want = Counter()
    for (doc, _), t in zip(texts, raw, strict=True):
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        spans = tuple(m.span() for m in re.finditer(b"\1+", bytes(gone)))
        want[doc, len(t), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g)] += 1
    got = repeats.cut_repeats(spark.createDataFrame([(*row, "x", "y") for row in texts], SCHEMA)).collect()
    assert Counter((r["doc_id"], r["n_bytes"], tuple((s["low"], s["high"]) for s in r["spans"]), bytes(r["kept"])) for r in got) == want


def test_frequent_passage_takes_few_rows_for_each_copy(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_ROWS", 2)
    sizes, keep = [], RunTables.keep

    def counted(self, *args, **options):
        table = keep(self, *args, **options)
        sizes.append(table.count())
        return table
    monkeypatch.setattr(RunTables, "keep", counted)
    rng = random.Random(7)  # made-up texts: one passage in surroundings that differ
    own = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(40))
    passage = own() + own()
    rows = [(i, f"{own()} {passage} {own()}") for i in range(60)]
    found = repeats.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(len(r["spans"]) == 1 and r["n_bytes"] - len(r["kept"]) >= len(passage) for r in found)
    assert max(sizes) < 30 * len(rows)


def test_near_vectors(spark):
    rng = random.Random(5)
    rows: list[tuple] = []
    for group in range(12):
        base = [rng.gauss(0, 1) for _ in range(16)]
        rows += [(len(rows) + k, [x + rng.gauss(0, 0.12) for x in base], group % 3, "x") for k in range(6)]
    rows += [(200, None, 1, ""), (201, [0.0] * 16, 1, ""), (202, [math.nan] * 16, 1, ""), (203, rows[0][1], None, ""), (204, [1.0, None], 1, ""), (0, rows[0][1], 0, "")]
    usable = [v is not None and None not in v and all(map(math.isfinite, v)) and any(v) and label is not None for _, v, label, _ in rows]
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True)) / math.sqrt(sum(x * x for x in a) * sum(x * x for x in b))
    links = [(i, j) for i in range(len(rows)) for j in range(i) if usable[i] and usable[j] and rows[i][2] == rows[j][2] and cosine(rows[i][1], rows[j][1]) >= 0.93]
    count, top = Counter(x for pair in links for x in pair), smallest(links, len(rows))
    want = Counter((rows[i][0], count[i], min(rows[j][0] for j in range(len(rows)) if top[j] == top[i])) for i in range(len(rows)))
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, row string")).collect()
    assert links and Counter((r["vec_id"], r["n_links"], r["component_id"]) for r in got) == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
