"""Ranked search, the prefix tree and line rules against brute force.

All texts and chats are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ratewise.llm import line_rules, prefix_tree, search

TERMS = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counted = [(i, Counter(TERMS.findall((t or "").translate(LOWER)))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(TERMS.findall((text or "").translate(LOWER)))
    rows = []
    for item, terms in wanted.items():
        scores = []
        for i, c in counted:
            damping = 10 + 90 * c.total() * n_docs // n_terms if c else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * damping)) for t in terms if t in c)
            if score > 0:
                scores.append((-score, i is None, i))
        rows += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


def test_ranking_matches_brute_force_with_ties_repeats_and_nulls(spark):
    rng = random.Random(11)
    words = ["the", "The", "of", "und", "é", "Ä1"] + [f"w{i}" for i in range(60)]
    text = lambda most: rng.choice([" ", ", ", "-"]).join(
        words[min(int(rng.expovariate(0.15)), 65)] for _ in range(rng.randrange(most)))
    docs = [(i, text(40)) for i in range(300)]
    docs += [(i + 300, docs[7][1]) for i in range(20)] + [(5, docs[5][1]), (None, docs[7][1]), (900, None), (901, "")]
    items = [(i, text(15)) for i in range(25)] + [(3, "w1 w2"), (None, "w5 the"), (40, None), (41, "nowhere")]
    found = search.search_documents(
        spark.createDataFrame([(*d, 1.5, "x") for d in docs], "doc_id long, text string, score double, terms string"),
        spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    none_last = lambda r: tuple((v is None, v) for v in r)
    assert sorted(map(tuple, found.collect()), key=none_last) == sorted(brute_ranking(docs, items, 7), key=none_last)


def test_reading_stops_before_the_ends_of_the_lists():
    rng = np.random.default_rng(1)
    tf = rng.integers(1, 4, 20_000)
    tf[:20] = 200
    # Every document has both terms, but few have them often.
    terms, begins = np.tile([0, 1], 10_000), np.arange(0, 20_001, 2)
    impact = search.impacts(np.full(20_000, 1000), tf, np.full(20_000, 100), 10_000, 1_000_000)
    lists = search.ImpactLists(begins, terms, impact, 2)
    looked_up = []
    look_up = lists.look_up
    lists.look_up = lambda docs: looked_up.append(len(docs)) or look_up(docs)
    found = lists.best(np.array([0, 1]), 5)
    totals = impact.reshape(-1, 2).sum(axis=1)
    assert found == [(int(totals[i]), int(i)) for i in np.lexsort((np.arange(10_000), -totals))[:5]]
    assert sum(looked_up) < 100


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search_documents(docs, items).count() == 0
    assert search.search_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def brute_tree(chats: dict[int, list[tuple]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in chats.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = {other[:len(node) + 1] for other in below if len(other) > len(node)}
        leaves = sum(not any(len(o) > len(n) and o[:len(n)] == n for o in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ids = ",".join(map(str, sorted(ends[node])))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), leaves,
                     saved, hashlib.sha256(ids.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("partitions", [1, 13])
def test_tree_matches_brute_force(spark, partitions):
    rng = random.Random(2)
    chats = {i: [(rng.choice(["user", ""]), rng.choice(["a", "é", ""])) for _ in range(rng.randrange(6))] for i in range(90)}
    chats |= {i: [("user", "hello"), ("bot", "hi")] * 3 for i in range(5_000, 5_040)}  # many copies, over two groups of ids
    chats[7] = [("user", str(i)) for i in range(300)]  # far deeper than all others
    turns = [(c, None if i == 0 else i, role or None, text or None, "x")
             for c, chat in chats.items() for i, (role, text) in enumerate(chat)] + [(None, 1, "user", "lost", "x")]
    rng.shuffle(turns)
    setting = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in setting}
    try:
        for key, value in setting.items():
            spark.conf.set(key, value)
        found = prefix_tree.prefix_tree(
            spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, path string"),
            spark.createDataFrame([(c,) for c in chats], "conv_id long")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    order = lambda r: (r[1], r[0], r[3], r[-1])
    assert sorted(map(tuple, found), key=order) == sorted(brute_tree(chats), key=order)


def test_tree_without_conversations_has_no_root(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_repeated_words_match_brute_force():
    rng = random.Random(4)
    texts = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.choice([0, 3, 5, 30, 200]))] for _ in range(40)]
    expected = []
    for words in texts:
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        expected.append(len({i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}))
    assert line_rules.repeated_words(texts).tolist() == expected


@pytest.mark.parametrize("line, rule", [
    ("This site uses cookies to give you the best experience.", "boilerplate"),
    ("Home | News | Sport | Weather | Contact", "navigation"),
    ("buy*** now### only%%% today&&& here", "symbols"),
    ("THIS OFFER ENDS VERY SOON, SO HURRY!", "capitals"),
    ("our products and more information", "no_marks"),
    ("The boat left at dawn. Nobody on the pier", None),
    ("A heading", None),
    ("She said that no page of the old book had ever mentioned the harbour.", None),
    ("Das kostet 5 $ (mit Versand)", None),
    ("« Je ne sais pas », dit-elle en fermant la porte.", None),
])
def test_line_rules(line, rule):
    assert line_rules.failed_rule(line.encode(), line.encode().split()) == rule


def test_texts_are_cleaned_before_they_are_judged(spark):
    prose = "The boat left the harbour before dawn and nobody on the pier waved."
    menu = "Home | News | Sport | Weather | Contact"
    texts = [(1, f"{menu}\n{prose}\n\n{prose} Again."), (2, f"{menu}\n{menu}\n{menu}\n{menu}\n{prose}"), (3, None), (4, ""),
             (5, "Too short."), (None, f"{prose}\n{prose}"), (7, prose * 3000)]
    docs = spark.createDataFrame([(*t, "mine") for t in texts], "doc_id long, text string, kept string")
    rows = {r["doc_id"]: r for r in line_rules.clean_lines(docs).collect()}
    assert rows[1]["kept"] is False and rows[1]["base_failed"] is True  # the prose repeats itself
    assert rows[1]["cleaned"] == f"{prose}\n\n{prose} Again." and rows[1]["text"] == texts[0][1]
    assert (rows[2]["n_dup_lines"], rows[2]["kept"], rows[2]["failed_lines"]) == (3, False, [0, 36, 0, 0, 0])
    assert rows[3]["cleaned"] is None and rows[4]["cleaned"] == "" and not rows[3]["kept"] and not rows[4]["kept"]
    assert rows[5]["base_failed"] and rows[None]["n_dup_lines"] == 1 and rows[7]["n_words"] == 12 * 3000 + 1
    alone = line_rules.clean_lines(docs.where("doc_id = 7 or doc_id is null"), keep_text=False)
    assert "text" not in alone.columns and "cleaned" not in alone.columns
    once = line_rules.clean_lines(spark.createDataFrame([(f"{menu}\n{prose}",)], "text string")).first()
    assert once["kept"] and once["cleaned"].startswith("The boat")
    assert line_rules.clean_lines(docs.limit(0)).count() == 0
