"""Training-data operators against brute force, round trips and held-out accuracy.

All texts, personal data and chats are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ratewise.llm import (chat, decontamination, licences, near_duplicates, neighbours, packing, pii, quality,
                          token_store, toxicity)
from ratewise.llm.tokens import Encoder, tokenizer_path

TEXTS = [(1, "One two three four five six seven eight nine ten eleven."), (2, None), (3, ""), (4, "a " * 5000),
         (None, "no id here"), (6, "One two three four five six seven eight nine ten eleven."), (6, "repeated id"),
         (6, "repeated id")]

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")


@pytest.fixture()
def docs(spark):
    """Nulls, repeats, a long text, and columns whose names the operators use too."""
    return spark.createDataFrame([(*r, "x", 1, 2) for r in TEXTS],
                                 "doc_id long, text string, fingerprint string, hits int, toxicity int")


def brute_components(prints: list[int], radius: int) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= radius:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_fingerprint_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) - (1 << 63) for _ in range(40)]
    prints = {p ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for p in base for _ in range(8)} | set(base)
    prints = sorted(prints)
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "p long"), 2)
    from ratewise.llm.components import connected_components
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = brute_components([p & (1 << 64) - 1 for p in prints], 2)
    got = [roots.get(p, p) for p in prints]
    assert len(set(zip(expected, got))) == len(set(expected)) == len(set(got))


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [
        (0, "no id here"), (1, TEXTS[0][1]), (2, ""), (4, TEXTS[3][1]), (6, "repeated id")]
    assert near_duplicates.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_benchmark_passages_match_brute_force(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "b", "C", "dé"])  # few words, so that windows repeat and overlap
    items = [(i, " ".join(word() for _ in range(rng.choice([0, 1, 2, 5, 12])))) for i in range(12)] + [(3, None), (None, "a b")]
    texts = [(i, "; ".join(word() for _ in range(rng.randrange(40)))) for i in range(60)] + [(60, None)]
    found = decontamination.find_benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string"),
                                                    spark.createDataFrame(items, "item_id long, text string"), window=6)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for row in found.collect():
        own, hit, names = words(row["text"]), set(), set()
        for item, text in items:
            item_words = words(text) if item is not None else []
            n = min(6, len(item_words))
            windows = {tuple(item_words[i:i + n]) for i in range(len(item_words) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names.add(str(item))
        ranges = list(zip(row["hits"][::2], row["hits"][1::2]))
        assert {i for a, b in ranges for i in range(a, b)} == hit
        assert (row["n_words"], row["item_ids"]) == (len(own), sorted(names))


def test_benchmark_blocks_give_the_same_result(docs, spark, monkeypatch):
    items = spark.createDataFrame([(1, "one two three four"), (2, "three four five six seven")], "item_id long, text string")
    key = lambda df: sorted((r["text"] or "", r["n_words"], r["hits"], r["item_ids"]) for r in df.collect())
    whole = key(decontamination.find_benchmark_passages(docs, items, window=4))
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 1)
    assert key(decontamination.find_benchmark_passages(docs, items, window=4)) == whole
    assert sum(bool(r[2]) for r in whole) == 2


def test_windows_are_near_equal_and_within_capacity():
    rng = random.Random(1)
    sizes = [rng.randint(1, 256) for _ in range(500)]
    part, parts = packing.windows_of(sizes, 1024)
    filled = np.bincount(part, weights=sizes, minlength=parts)
    assert filled.max() <= 1024 and filled.max() - filled.min() < 16 and parts <= sum(sizes) / 1024 + 3


@needs_tokenizers
def test_packed_pieces_rebuild_every_document(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    encode = Encoder(open(path, encoding="utf-8").read()).encode_directly
    rows = packing.pack_documents(docs.where("doc_id < 6"), path).orderBy("doc_id", "start").collect()
    for doc_id, text in TEXTS[:4]:
        ids = b"".join(bytes(r["ids"]) for r in rows if r["doc_id"] == doc_id)
        assert ids == encode(text or "") + bytes(4)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + len(r["ids"]) // 4
    assert max(ends.values()) <= 1024


@needs_tokenizers
def test_token_store_round_trip(spark, docs, scratch):
    path = tokenizer_path("word_bpe_49k.json")
    token_store.write_token_store(docs, f"{scratch}/store", path, end_id=2)
    rows = token_store.read_token_store(spark, f"{scratch}/store").orderBy("start").collect()
    encode = Encoder(open(path, encoding="utf-8").read()).encode_directly
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 6, 6, 6]
    assert [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows[:-1]]).tolist()
    assert bytes(rows[4]["ids"]) == encode(TEXTS[3][1]) + b"\2\0\0\0"
    assert [r["doc_id"] for r in token_store.read_token_store(spark, f"{scratch}/store", [4, 99]).collect()] == [4]


def test_pattern_spans_match_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choice(["1", "2", "45", "256", "4242", ".", ".", "-", " ", "+", "@", "a", "b.c", "(", "é"])
                       for _ in range(rng.randrange(25)))
        expected = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                        or kind == "card" and 12 <= len(digits) <= 19 and pii.luhn(digits)
                        or kind == "phone" and 9 <= len(digits) <= 15):
                    expected.append((*m.span(), kind))
        assert pii.pattern_spans(text) == sorted(expected, key=lambda s: (s[0], pii.KINDS.index(s[2])))


def test_random_field_separates_neighbouring_spans(spark):
    rng = random.Random(4)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    card = lambda: next(c for c in iter(lambda: "4" + number(15), None) if pii.luhn(c))
    texts = [f"call +1 ({number(3)}) 555-{number(4)} or pay {card()} before 2024, item {number(5)}." for _ in range(60)]
    weights = pii.fit(texts)
    text = f"ask +1 (212) 555-0123 {card()} now"
    base, added = pii.all_spans(text, weights)
    assert base == [] and [k for *_, k in added] == ["phone", "card"]
    masked = pii.mask_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id int, text string"), weights)
    assert [r["text"] for r in masked.collect()] == ["ask [phone] [card] now", None, ""]


def test_sample_holds_different_texts(spark, monkeypatch):
    texts = [f"call 555 {i:04}" for i in range(20)]
    monkeypatch.setattr(pii, "SAMPLE_DOCUMENTS", 10)
    docs = spark.createDataFrame([(t,) for t in texts for _ in range(30)], "text string")
    assert len(set(pii.sample_texts(docs))) == len(pii.sample_texts(docs)) == 10


def test_numbers_in_long_lines_are_found_whole():
    rng = random.Random(9)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    weights = pii.fit([f'call +1 {number(3)} {number(3)} {number(4)} before 2024, "item":{number(5)},"size":{number(3)}.'
                       for _ in range(60)])
    for phone, between in (("555 123 4567", " "), ("555-123-4567", ',"tel":'), ("555-123-4567", "，电话")):
        text = between.join([phone] * 40)
        assert [text[a:b] for a, b, _ in pii.all_spans(text, weights)[1]] == [phone] * 40


def test_toxicity_finds_documents_and_sentences():
    rng = random.Random(6)
    plain = lambda: " ".join(rng.choice(["tree", "house", "river", "stone", "cloud", "light"]) for _ in range(6)) + "."
    bad = lambda: f"you gruntling{rng.choice(['s', 'ed', 'er'])} {plain()}"
    texts, labels = [], []
    for i in range(400):
        sentences = [plain() for _ in range(rng.randint(1, 6))]
        if i % 5 == 0:
            sentences.insert(rng.randrange(len(sentences) + 1), bad())
        texts.append(" ".join(sentences).encode())
        labels.append(int(i % 5 == 0))
    score = toxicity.fit(texts[:300], labels[:300]).scorer()
    assert [int(score(t)[0] >= 0.5) for t in texts[300:]] == labels[300:]
    assert score(b"A tree. You gruntlings! A stone.")[1] == ["You gruntlings"]
    assert score(b"") == (0.0, [])
    assert toxicity.fit([], []).scorer()(b"text")[0] < 0.5


def test_quality_on_held_out_documents(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    good = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(8)) + "."
    rows = [(i, good() if i % 3 else " ".join(["BUY!!"] * rng.randint(9, 99))) for i in range(300)] + [(300, None), (301, "")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None)], "doc_id long, quality int")
    found = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert len(found) == 302 and all(0 <= r["quality"] <= 1 for r in found)
    assert all((r["quality"] > 0.5) == (r["doc_id"] % 3 > 0) for r in found if 200 <= r["doc_id"] < 300)


def test_only_maximal_conversations_are_rendered(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    logged = {1: talk[:1], 2: talk[:2], 3: talk, 4: talk, 5: [("user", "hi"), ("assistant", "no")], None: talk[:1]}
    turns = [(c, i, *t) for c, ts in logged.items() for i, t in enumerate(ts)]
    chats = chat.render_chats(spark.createDataFrame(turns + turns[:2], "conv_id long, turn long, role string, text string"))
    assert {(r["conv_id"], r["copies"], r["n_turns"]) for r in chats.collect()} == {(3, 2, 3), (5, 1, 2)}
    assert chats.where("conv_id = 5").first()["chat"] == "<|user|>\nhi<|end|>\n<|assistant|>\nno<|end|>\n"


def test_neighbours_reach_recall_and_order(spark):
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.standard_normal((40, 16)), 25, axis=0) + 0.3 * rng.standard_normal((1000, 16))
    vectors[500:520] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 1000, 50):
        cosines = np.round(unit @ unit[q], 12)
        nearest = [i for i in np.lexsort((np.arange(1000), -cosines)).tolist() if i != q][:5]
        got = [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])]
        hits += len(set(got) & set(nearest))
        if q in (0, 500):
            assert got == nearest
    assert len(found) == 100 and hits >= 90


def test_clustered_vectors_are_mostly_skipped():
    rng = np.random.default_rng(11)
    vectors = np.repeat(rng.standard_normal((200, 32)), 50, axis=0) + 0.2 * rng.standard_normal((10_000, 32))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    points = unit @ rng.standard_normal((32, neighbours.PROJECTIONS))
    cell = neighbours.Cell(np.arange(len(vectors)), vectors, points)
    ratio, asked, hits = neighbours.stopping_ratio(), range(0, 10_000, 50), 0
    for q in asked:
        found = cell.nearest(vectors[q], points[q], 6, ratio, 2.0)
        hits += len({i for _, i in found} & set(np.argsort(-(unit @ unit[q]))[:6].tolist()))
    assert hits >= 0.9 * 6 * len(asked)
    assert cell.verified < 0.05 * len(vectors) * len(asked)


def test_cells_hold_and_bound_their_points():
    rng = np.random.default_rng(12)
    points = np.concatenate([rng.standard_normal((500, 3)), np.zeros((300, 3))])
    tree = neighbours.KdTree(points, 50)
    leaves = tree.leaf_of(points)
    used = np.unique(leaves)
    assert all((leaves == leaf).sum() <= 50 or not np.ptp(points[leaves == leaf]) for leaf in used)
    tree.bound(used, *(np.array([f(points[leaves == leaf], axis=0) for leaf in used]) for f in (np.min, np.max)))
    touched = dict(tree.touched(points, np.full(len(points), 0.4)))
    for q in range(0, 800, 37):
        near = np.linalg.norm(points - points[q], axis=1) <= 0.4
        assert all(q in touched[leaf] for leaf in np.unique(leaves[near]))
    assert sum(map(len, touched.values())) < 0.7 * len(used) * len(points)


def test_repeated_rows_leave_room_for_neighbours(spark):
    rng = np.random.default_rng(10)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((30, 8)))]
    near = [(1, (np.array(rows[1][1]) + 0.001 * i).tolist()) for i in range(1, 9)]  # one id with nine vectors
    table = spark.createDataFrame(rows + [rows[0]] * 8 + near, "vec_id long, embedding array<double>")
    queries = spark.createDataFrame(rows[:2], table.schema)
    found = neighbours.nearest_neighbours(table, queries).collect()
    unit = lambda v: np.array(v) / np.linalg.norm(v)
    for q in (0, 1):
        others = sorted((-round(float(unit(v) @ unit(rows[q][1])), 12), i) for i, v in rows + near if i != q)[:5]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == [i for _, i in others]


def test_licence_notices(spark):
    rows = [(1, "Some text. Released under the MIT License. More text."), (2, "We release a license plate."), (3, None),
            (4, "licensed under the apache license, version 2.0\n")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [[n["licence"] for n in r["licences"]] for r in found] == [["MIT"], [], [], ["Apache-2.0"]]


def test_licence_texts_headers_and_wrapped_notices():
    finder = licences.NoticeFinder(licences.known_templates(), licences.LEAST_DICE)
    full = lambda name: licences.known_templates()[name][-1]
    around = "Notes on the tool and its many uses follow here, in no order. " * 40
    header = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
              "License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n")
    wrapped = "our tool is licensed under the GNU\nGeneral Public License, version 3 and was written at home"
    texts = {full("MIT"): "MIT", full("BSD-3-Clause"): "BSD-3-Clause", full("GPL-2.0"): "GPL-2.0", header: "GPL-3.0", wrapped: "GPL-3.0"}
    for text, name in texts.items():
        assert list(finder.find(text.encode())) == list(finder.find((around + text + around).encode())) == [name]
    assert finder.find(around.encode()) == {}


@needs_tokenizers
@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_pieces_give_the_ids_of_whole_texts(file):
    with open(tokenizer_path(file), encoding="utf-8") as definition:
        encoder = Encoder(definition.read())
    rng = random.Random(8)
    letters = "abcdefgABCXYZéèÉßñÿŷıİªµºÅ" + "é" + "жд漢字'’0129.,;!?-_ \n\t "
    for _ in range(4_000):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(25)))
        assert encoder.encode(text) == encoder.encode_directly(text), repr(text)


@needs_tokenizers
@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_known_words_with_marks_or_on_two_lines_are_not_encoded_again(file):
    with open(tokenizer_path(file), encoding="utf-8") as definition:
        encoder = Encoder(definition.read())
    directly, asked = encoder.encode_directly, []
    encoder.encode_directly = lambda text: asked.append(text) or directly(text)
    words = ["Usage", "of", "énergie", "meters"]
    texts = [f"{a} {b}.\n{a} {a}$$$ {b}\n{a}" for a in words for b in words]
    assert [encoder.encode(text) for text in texts] == [directly(text) for text in texts]
    assert sorted(asked) == ["$$$", "."]


@needs_tokenizers
@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encoded_together_keep_their_own_ids(file):
    with open(tokenizer_path(file), encoding="utf-8") as definition:
        encoder = Encoder(definition.read())
    texts = ["a b", None, "", " ", "a  b", "b.\n\nb a", "a \nb", " a", "b", "it's.\nit's b", "b\nx\u0301 a", "a b"]
    assert encoder.encode_all(pa.array(texts)[1:]) == [encoder.encode_directly(text or "") for text in texts[1:]]


@needs_tokenizers
@pytest.mark.parametrize("texts", [["a b"], ["tiny", "other tiny text"], [f"text number {i} about the same thing" for i in range(400)]])
def test_small_stores_share_a_dictionary_too(spark, scratch, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_store.write_token_store(docs, f"{scratch}/store", tokenizer_path("word_bpe_49k.json"), end_id=2)
    assert len(spark.read.parquet(f"{scratch}/store/dictionary").first()["dictionary"]) > 0
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as definition:
        encoder = Encoder(definition.read())
    found = {r["doc_id"]: bytes(r["ids"]) for r in token_store.read_token_store(spark, f"{scratch}/store").collect()}
    assert found == {i: encoder.encode(t) + b"\2\0\0\0" for i, t in enumerate(texts)}
