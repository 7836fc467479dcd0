"""Token files, page texts, benchmark leaks, mixing and the trained models on small invented rows."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import jobs, languages, leaks, licences, mixing, token_files, toxicity
from starforge.llm.hashing import text_bytes
from starforge.llm.huffman import Codebook, code_lengths
from starforge.llm.pages import extract_text, main_text
from starforge.llm.tables import RunTables


def test_huffman_round_trip_and_limit():
    rng = np.random.default_rng(1)
    counts = np.array([2**i for i in range(30)] + [0, 7])
    lengths = code_lengths(counts, 16)
    assert lengths.max() <= 16 and lengths[30] == 0 and np.sum(2.0 ** -lengths[lengths > 0]) <= 1
    book, symbols = Codebook(lengths), rng.choice([*range(30), 31], 1000)
    bits, offsets = book.encode(symbols)
    assert (book.decode(bits, offsets, 1000) == symbols).all()


def test_token_files(spark):
    from tokenizers import Tokenizer

    rows = [(3, "The cat, the CAT. Don't!"), (1, None), (2, ""), (5, "x<|endoftext|>y <|ENDOFTEXT|>"), (4, "Élan é,. a...b 3.14,  ok\x01"), (None, "last. first")]
    path = jobs.tokenizer_file()
    found = token_files.read_tokens(spark, token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path)).collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    want = {}
    for doc, text in sorted(rows, key=lambda r: r[0] or 0):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want[doc] = start, ids
        start += len(ids)
    assert {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found} == want
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.read_tokens(spark, token_files.write_tokens(empty, path)).count() == 0


def test_word_ids_remember_few_words():
    words = token_files.WordIds(jobs.tokenizer_file())
    for start in range(0, 900_000, 100_000):
        words.encode(*text_bytes(pa.array([" ".join(np.base_repr(i, 36) + "q" for i in range(start, start + 100_000)).translate(str.maketrans("0123456789", "abcdefghij"))])))
    assert 0 < len(words.number) <= 500_000


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<p>Tom &amp; Ann,\n  here", "Tom & Ann, here"),
    ("<nav>Menu</nav><article><header>By me</header><h1>Head</h1><p><b>One, two.<br><p>Three</p><aside>Ad</aside><div class='comments'><p>Nice, so nice</p></div></article><footer>End</footer>", "Head\nOne, two.\nThree"),
    ("<body><div class=menu><a href=x>Home, sweet</a></div><div id=story><p>A long story, with commas, goes on.</p><p>It ends.</p></div><form>Name<input></form><script>var a='</p>'</script></body>", "A long story, with commas, goes on.\nIt ends."),
    ("<div class='content-with-sidebar'><article><p>A story, told.</p></article></div><p>Old shop</p>", "A story, told."),
    ("<div class='layout-sidebar-right'><div class='sidebar'><p>Buy now</p></div><p>A long story, with commas, goes on.</p><p>It ends.</p></div><footer>Shop</footer>", "A long story, with commas, goes on.\nIt ends."),
    ("<div class='layout-sidebar-right'><article><p>Short.</p></article></div><div class='related'><article><p>No</p></article></div>", "Short."),
    ("<div><p>A story, told.</p></div><div class='comments'><p>What a long, long, long answer to it.</p></div>", "A story, told."),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_article_keeps_what_only_sounds_like_a_box():
    html = ("<article><svg/><h2 id='related-work'>Related</h2><section id='search'><p>One.</p></section><p class='share-price'>Up.</p><svg></svg>"
            "<div class='related-posts'><p>No</p></div><div id='comments'>No</div><div class='ad'>No</div></article>")
    assert main_text(html) == "Related\nOne.\nUp."
    prose = "<p>" + "A sentence, with commas, and words. " * 5 + "</p>"
    beside = main_text(f"<div><div><h1>Title</h1></div><div>{prose}{prose}</div><div><p>Last one.</p></div><div><a href='x'>More</a></div></div>").split("\n")
    assert (beside[0], len(beside), beside[-1]) == ("Title", 4, "Last one.")


@pytest.mark.parametrize("piece", ["<a ", "<b>x", "<div>x", "<p><b>x", "<svg>", "<!-", "</i>", "<a '"])
def test_time_follows_the_length_of_broken_pages(piece):
    start = time.process_time()
    main_text(piece * (500_000 // len(piece)))
    assert time.process_time() - start < 20  # seconds; work that grows with the square takes hours


def test_extract_text_counts_code_points(spark):
    row = extract_text(spark.createDataFrame([(1, "u", "<article><p>é😀</p></article>", "x")], "page_id long, url string, html string, text string")).first()
    assert tuple(row) == (1, "u", "é😀", 2)


def test_leaks(spark):
    rng = random.Random(2)
    words = lambda n: [f"word{rng.randrange(5000)}" for _ in range(n)]
    items = [words(25) for _ in range(5)]
    edited = [w if i % 6 else "new" for i, w in enumerate(items[1])]
    docs = [(1, " ".join(words(50) + items[0] + words(50))), (2, " ".join(words(9) + edited)), (3, " ".join(words(200))), (4, None), (5, ""), (6, " ".join(items[0]).upper())]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None), (8, "word1")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in leaks.find_leaks(docs, benchmark).collect()}
    assert found.keys() == {(1, 0), (2, 1), (6, 0)} and found[1, 0] == 1 and 0.5 < found[2, 1] < 1
    assert {r["doc_id"] for r in leaks.without_leaks(docs, benchmark).collect()} == {3, 4, 5}


def test_edited_copies_beside_a_verbatim_one(spark):
    rng = random.Random(4)
    words = lambda n: [f"word{rng.randrange(5000)}" for _ in range(n)]
    item = words(38)
    edited = [w if i % 5 or not i else "new" for i, w in enumerate(item)]  # common seeds only, since each copy is edited alike
    docs = [(0, " ".join(words(20) + item))] + [(i, " ".join(words(20) + edited + words(20))) for i in range(1, 31)] + [(31, " ".join(words(20) + item[:9] + words(60)))]
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {r["doc_id"] for r in found.collect()} == set(range(31))


def test_rake_reaches_targets(spark):
    cells = spark.createDataFrame([(s, t, 1.0 + i) for i, (s, t) in enumerate((s, t) for s in "abc" for t in "xy")], "source string, topic string, weight double")
    targets = {"source": spark.createDataFrame([("a", 0.5), ("b", 0.3), ("c", 0.2)], "source string, target double"), "topic": spark.createDataFrame([("x", 0.6), ("y", 0.4)], "topic string, target double")}
    fitted = mixing.rake(cells, targets, RunTables(spark, "test"))
    for column, want in targets.items():
        got = dict(fitted.groupBy(column).agg(F.sum("weight")).collect())
        assert all(abs(got[k] - v) < 2e-4 for k, v in want.collect())


def test_mix_keeps_rows_and_columns(spark):
    rows = [(i, "text " * 20, "big" if i % 10 else "small", "en", "x") for i in range(2000)] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    kept = mixing.mix_documents(docs, share=0.3).select("doc.*")
    assert kept.columns == docs.columns
    small, n = kept.where("source = 'small'").count(), kept.count()
    assert 450 < n < 750 and small / n > 0.12  # a tenth of all rows, lifted
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def held_out_rows(root: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], root)


def test_languages_on_held_out_texts(spark):
    root = held_out_rows("sf0.01")
    known = {r["doc_id"]: r["lang"] for r in jobs.read(spark, root, "documents").collect()}
    found = [r for r in jobs.document_languages(spark, root).collect() if r["held_out"]]
    assert sum(known[r["doc_id"]] == r["lang_pred"] for r in found) > 0.97 * len(found)
    models = languages.learn_languages(jobs.read(spark, root, "documents"))
    odd = spark.createDataFrame([(None,), ("",), ("12 :-)",), ("\U0001f600 \U0001f680!",)], "text string").select(languages.language_of(F.col("text"), models).alias("l")).collect()
    assert all(r["l"]["lang"] == "und" and r["l"]["rejected"] for r in odd)


def test_languages_keep_every_n_gram(spark):
    # Made up for the test: random characters, of which nearly every four in a row are new.
    text = "".join(map(chr, np.random.default_rng(3).integers(0x4E00, 0x9FA5, 2_100_000)))
    models = languages.learn_languages(spark.createDataFrame([(text, "xx"), ("plain words", "yy")], "text string, lang string"))
    assert len(models.hashes) > 2_090_000


def test_all_texts_set_the_limits_of_a_language(spark):
    # Made up for the test: 30,000 usual texts and a few with other words, each of which counts.
    rows = spark.range(30_000).select(F.concat(F.lit("some usual words "), F.col("id").cast("string")).alias("text"), F.lit("xx").alias("lang"))
    seen, calibrate = [], languages.LanguageModels.calibrate
    try:
        languages.LanguageModels.calibrate = lambda self, measured: (seen.append(measured.count()), calibrate(self, measured))
        models = languages.learn_languages(rows)
    finally:
        languages.LanguageModels.calibrate = calibrate
    assert seen == [30_000] and 0 < models.usual[0] < 1 and np.isfinite(models.spread).all()


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "A text.", None), (2, None, "en"), (3, "12", "en")], "doc_id long, text string, lang string")
    for some in (docs, docs.limit(0)):
        models = languages.learn_languages(some)
        assert {tuple(r["l"]) for r in docs.select(languages.language_of(F.col("text"), models).alias("l")).collect()} == {("und", 0.0, False)}


def test_letters_beyond_16_bits_count(spark):
    assert languages.grams(*text_bytes(pa.array(["\U00020000\U0001f600a", "\U0001f600"])))[2].tolist() == [2, 0]


def test_unlabelled_documents_go_on(spark):
    docs = spark.createDataFrame([(1, "A text.", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert corpus_pipeline.known_languages(spark, docs, "").count() == 2


def test_toxicity_on_held_out_texts(spark):
    root = held_out_rows("sf0.1")
    labels = {r["doc_id"]: r["toxic"] for r in jobs.read(spark, root, "labels").collect()}
    found = [(labels[r["doc_id"]], r["predicted"]) for r in jobs.document_toxicity(spark, root).collect() if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert sum(y == p for y, p in found) > 0.96 * len(found)
    none = jobs.read(spark, root, "documents").limit(0)
    assert toxicity.learn_toxicity(none, jobs.read(spark, root, "labels")).score(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()["score"] == 0.0


def test_licences(spark):
    docs = jobs.read(spark, held_out_rows("sf0.01"), "documents")
    rows = [(1, "Some prose.\nDistributed under the MIT License."), (2, "The cat sat on the mat."), (3, None), (4, "")]
    found = licences.learn_licences(docs).find(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["paragraph"], r["licence"]) for r in found] == [(1, 1, "MIT")]


def test_licences_within_long_lines(spark):
    docs = jobs.read(spark, held_out_rows("sf0.01"), "documents")
    prose = " ".join(["The cat sat on the mat and looked at the rain, which fell on the old stone wall."] * 25)
    rows = [(n, f"{prose[:n]} Released under the MIT License. {prose}") for n in (0, 150, 400, 1000, 2000)]
    rows += [(9, f"{prose} Licensed under CC BY-SA 4.0. {prose} Released under the MIT License. {prose}"), (10, prose)]
    found = licences.learn_licences(docs).find(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == [(0, "MIT"), (9, "CC-BY-SA"), (9, "MIT"), (150, "MIT"), (400, "MIT"), (1000, "MIT"), (2000, "MIT")]


def test_all_passages_teach_what_is_no_notice(spark, monkeypatch):
    kept, keep = [], RunTables.keep
    monkeypatch.setattr(RunTables, "keep", lambda self, *args: kept.append(keep(self, *args)) or kept[-1])
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("A general line "), "id").alias("text"))
    licences.learn_licences(docs)
    assert [table.agg(F.sum("n")).first()[0] for table in kept] == [3000]
    found = licences.learn_licences(docs.limit(0)).find(spark.createDataFrame([(1, "Released under the MIT License."), (2, "A line.")], "doc_id long, text string"))
    assert [(r["doc_id"], r["licence"]) for r in found.collect()] == [(1, "MIT")]
