"""Manifests, tries and packed sequences against plain versions of themselves, on small made-up rows."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm import manifest, packing, prefix_trie
from starforge.llm.byte_ids import ByteIds
from starforge.llm.hashing import text_bytes

DOCS = "doc_id long, lang string, text string, tree string"
TURNS = "conv_id long, turn long, role string, text string, path string"


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree_root(leaves: list[str]) -> str:
    while len(leaves) > 1:
        leaves = [sha("".join(leaves[i : i + 2])) for i in range(0, len(leaves), 2)]
    return leaves[0]


def test_addresses_keep_lower_subtrees_in_one_piece():
    by_level = manifest.addresses(4)
    assert sorted(np.concatenate(by_level)) == list(range(15))
    assert by_level[0].tolist() == [0] and by_level[1].tolist() == [1, 2]
    assert [[by_level[2][i], *by_level[3][2 * i : 2 * i + 2]] for i in range(4)] == [[3, 4, 5], [6, 7, 8], [9, 10, 11], [12, 13, 14]]


@pytest.mark.parametrize("height", [1, 2, 10])  # small blocks make many tiers
def test_manifest_equals_plain_trees(spark, height):
    rows = [(i, ["en", "de", None, ""][min(i % 7, 3)], f"text {i}" if i % 5 else None, "x") for i in range(21)] + [(3, "", "text 3", "y")] * 2
    leaf = lambda r: sha("".join("-" if v is None else f"{len(str(v))}:{v}" for v in r[:3]))
    groups = {g: tree_root([leaf(r) for r in sorted(rows, key=lambda r: (r[0], leaf(r))) if r[1] == g]) for g in (None, "", "de", "en")}
    path = manifest.write_manifest(spark.createDataFrame(rows, DOCS), manifest.row_digest("doc_id", "lang", "text"), height=height)
    proofs = manifest.read_proofs(spark, path)
    found = proofs.withColumn("folded", manifest.fold(F.col("digest"), F.col("steps"))).withColumn("other", manifest.fold(F.sha2(F.lit("x"), 256), F.col("steps"))).collect()
    assert Counter((r["doc_id"], r["digest"]) for r in found) == Counter((r[0], leaf(r)) for r in rows)
    assert {r["subroot"] for r in found} == set(groups.values())
    assert {r["root"] for r in found} == {r["folded"] for r in found} == {tree_root(list(groups.values()))}
    assert all(r["other"] != r["root"] for r in found)


def test_manifest_of_nothing(spark):
    path = manifest.write_manifest(spark.createDataFrame([], DOCS), manifest.row_digest("doc_id", "text"))
    assert manifest.read_proofs(spark, path).collect() == []


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    below = lambda top: [p for p in members if p[: len(top)] == top]
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}
    return Counter(
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), sum(not children[q] for q in below(p)),
         sum((len(members[q]) - 1) * len(q[-1][1]) for q in below(p) if q), sha(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p))))
        for p, m in members.items())


@pytest.mark.parametrize("shard", [3, 200_000])  # small ranges share most of their nodes
def test_trie_equals_plain_one(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 4)
    said = [("user", "hello"), ("assistant", "yes"), ("user", ""), ("", "é" * 40)]  # made-up turns
    conversations = {i: [said[(i * k) % 4] for k in range(i % 6)] for i in range(40)} | {i: [said[0]] * 3 for i in range(100, 120)} | {7000: [said[1]] * 300}
    rows = [(c, k if k else None, role or None, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS)
    found = prefix_trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert Counter(map(tuple, found.collect())) == plain_trie(conversations)


def test_trie_of_nothing(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_middle_first_names_each_once():
    assert list(prefix_trie.middle_first(7))[:2] == [3, 1] and sorted(prefix_trie.middle_first(100)) == list(range(100))


def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_give_the_ids_of_whole_texts():
    texts = ["", "a", "Don't  stop\n\nit's 12,5 é! ", " \t", "<|endoftext|> a<|endoftext|>", "wide　space  x ", "漢字 été's ÷×", "!'s 'll\x1cx"]
    encoder, tokenizer = ByteIds(byte_tokenizer()), Tokenizer.from_file(byte_tokenizer())
    for some in (texts, [t for t in texts if "<|" not in t]):
        ids, at = encoder.encode(*text_bytes(pa.array(some)))
        assert [ids[i:j].tolist() for i, j in zip(at[:-1], at[1:], strict=True)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in some]


def test_searches_keep_every_piece_and_need_few_sequences():
    random = np.random.default_rng(5)
    for stock in (Counter(random.integers(1, 101, 500).tolist()), Counter({60: 9}), Counter({1: 250}), Counter({50: 7, 51: 7, 49: 7})):
        for packed in (packing.best_fit(stock, 100), packing.tightest_fit(stock, 100), packing.evolve([], stock, 100, packing.Random(1))[0]):
            assert Counter(n for b in packed for n in b) == stock and max(map(sum, packed)) <= 100
            assert packing.fewest(stock, 100) <= len(packed) <= 1.1 * packing.fewest(stock, 100) + 1


def test_shares_repeat_for_any_number_of_pieces():
    stock = np.bincount(np.random.default_rng(6).integers(1, 101, 5000), minlength=101) * 1_000_000
    used = np.zeros(101, dtype=np.int64)
    sequences = 0
    for one, times in packing.pack_lengths(stock, lambda share: packing.best_fit(share, 100)):
        np.add.at(used, list(one), times)
        sequences += times
    assert (used == stock).all() and sequences <= 1.02 * packing.fewest(Counter(dict(enumerate(stock.tolist()))), 100)


def test_packed_sequences_hold_the_texts(spark):
    texts = ["word " * n for n in (1, 5, 9, 10, 11, 30, 3, 3, 3)] + ["", None, "été " * 500]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 2)], "doc_id long, text string, offset int")
    pieces = packing.token_pieces(docs, byte_tokenizer(), 16, 2)
    packed = packing.pack_pieces(pieces.withColumn("place", F.lit("x")), 16)
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.join_sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 16
    tokenizer, whole = Tokenizer.from_file(byte_tokenizer()), {}
    for r in sorted(packed.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        assert r["place"] == "x" and (r["piece"] == 0 or r["length"] == 16)
        whole.setdefault(r["doc_id"], []).extend(sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]].tolist())
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    expected[0] *= 2  # the repeated row
    assert whole == expected


def test_packing_of_nothing(spark):
    pieces = packing.token_pieces(spark.createDataFrame([], "doc_id long, text string"), byte_tokenizer(), 16, 2)
    assert packing.pack_pieces(pieces, 16).collect() == []
