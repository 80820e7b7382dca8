"""The corpus pipeline's stages. All texts and personal data are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from ratewise.llm import pii
from ratewise.llm.tokens import tokenizer_path
from ratewise.session import scratch_location

WORDS = "river stone market window garden letter winter music harbour bread copper candle forest ladder silver meadow".split()
PASSAGE = "the quick auditor counted eleven copper kettles behind the old harbour wall twice"
# Columns whose names the operators use for their own results.
COLUMNS = "doc_id long, text string, toxicity string, n_words int, hits string, item_ids int, masked_text string, rest int"


def sentence(rng, n=14):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(6)
    texts = {i: " ".join(sentence(rng) for _ in range(5)) for i in range(120)}
    for i in range(0, 40, 2):
        texts[i] += " You are a hopeless blockhead."
    texts[200], texts[201] = texts[41], texts[41]
    texts[202] = f"{sentence(rng)} {PASSAGE.title()}. {sentence(rng)}"
    texts[203] = f"{sentence(rng)} Write to ann.lee@example.org since 2024-01-31 12:00:00. {sentence(rng)}"
    texts[204], texts[205] = None, ""
    rows = [(i, t, "mine", 1, "mine", 2, "mine", 3) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i < 40 and i % 2 == 0)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("stage, gone", [
    ("toxicity", set(range(0, 40, 2))), ("near_duplicates", {200, 201, 205}), ("decontamination", {202}), ("personal_data", set())])
def test_stage_keeps_all_other_documents_and_columns(spark, tables, stage, gone):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, tables)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    before, after = ({r["doc_id"]: r.asDict() for r in df.collect()} for df in (docs, kept))
    assert before.keys() - after.keys() == gone
    if stage == "personal_data":
        assert "Write to [email] since 2024-01-31 12:00:00." in after[203]["text"]
        del before[203], after[203]
    assert all(after[i] == before[i] for i in after)
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs.limit(0), tables).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_run_packs_what_all_stages_keep_and_leaves_one_folder(spark, tables):
    root = os.path.dirname(scratch_location(spark, "any")).removeprefix("file:")
    before = set(os.listdir(root))
    packed = corpus_pipeline.run(spark, tables)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == (
        set(range(120)) - set(range(0, 40, 2)) | {203, 204})
    assert [f.partition("-")[2].partition("-")[0] for f in set(os.listdir(root)) - before if f.startswith("corpus-")] == ["packing"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_budget_counts_what_each_stage_keeps(spark, tables):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    size = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    expected = []
    for gone in (set(), set(range(0, 40, 2)), {200, 201, 205}, {202}):
        texts = {i: t for i, t in texts.items() if i not in gone}
        expected.append((len(texts), sum(map(size, texts.values()))))
    texts[203] = texts[203].replace("ann.lee@example.org", "[email]")
    expected.append((len(texts), sum(map(size, texts.values()))))
    budget = corpus_pipeline.token_budget(spark, tables, by=("toxicity",)).orderBy("step").collect()
    assert [r["stage"] for r in budget] == ["documents", "toxicity", "near_duplicates", "decontamination", "personal_data"]
    assert [(r["n_documents"], r["n_tokens"]) for r in budget] == expected


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_budget_needs_one_python_worker_a_task(spark, tables, monkeypatch):
    plans, count = [], corpus_pipeline.with_token_counts

    def recorded(docs, *args):
        plans.append(count(docs, *args)._jdf.queryExecution().analyzed().toString())
        return count(docs, *args)

    monkeypatch.setattr(corpus_pipeline, "with_token_counts", recorded)
    corpus_pipeline.token_budget(spark, tables, by=("toxicity",))
    assert [plan.count("MapInArrow") for plan in plans] == [1, 1]


def test_other_numbers_are_no_personal_data():
    rng = random.Random(3)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    card = lambda: next(c for c in iter(lambda: "4" + number(15), None) if pii.luhn(c))
    grouped = lambda c: " ".join(c[i:i + 4] for i in range(0, 16, 4))
    weights = pii.fit([f"call +1 {number(3)} {number(3)} {number(4)} or pay with {grouped(card())} from 10.0.{number(2)}.7" for _ in range(60)])
    for text in ("2024-01-31 12:00:00", "year 2019 2020 2021 2022 was", "lat 52.5200 13.4050", "born 31.01.1984 in", "0.5 0.25 0.125",
                 "1.234.567,89 EUR", "2020-2021 2021-2022"):
        assert pii.all_spans(text, weights) == ([], []), text
    for text in ("call 555 123 4567 now", "or 555-123-4567.", "card 4111.1111.1111.1111 ok"):
        assert len(pii.all_spans(text, weights)[1]) == 1, text


def test_best_segmentation_beats_all_others():
    import numpy as np
    rng = random.Random(9)
    for trial in range(60):
        text = "".join(rng.choice("12 .-a@+(") for _ in range(9))
        weights = np.random.default_rng(trial).normal(size=(len(pii.FEATURES), len(pii.KINDS)))
        for start, end in pii.regions(text):
            lattice = pii.Lattice.of(text, start, end)
            value = {edge: score for edge, score in zip(lattice.edges, (lattice.features @ weights).max(axis=1).tolist())}

            def best(i):
                if i == len(lattice.offsets) - 1:
                    return 0.0
                return max([best(i + 1)] + [score + best(b) for (a, b), score in value.items() if a == i])

            places = {int(p): i for i, p in enumerate(lattice.offsets)}
            found = pii.best_spans(text, start, end, weights)
            assert sum(value[places[a], places[b]] for a, b, _ in found) == pytest.approx(best(0))
