"""From raw documents to packed training sequences.

Five stages, each on all that the one before kept: toxic documents go, one of
each group of near duplicates stays, documents with benchmark passages go,
personal data is masked, and the rest is packed into sequences. ``run`` writes
each stage's result as Parquet under the cluster's checkpoint folder, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import decontamination, near_duplicates, packing, pii, toxicity
from ratewise.llm.tokens import tokenizer_path, with_token_counts
from ratewise.session import discard_scratch, scratch_location

BUDGET_COLUMN = "_tokens_of_text"


def _with_rest(docs: DataFrame) -> DataFrame:
    """``text`` and, as ``rest``, all other columns, so that none clashes with what an operator adds."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest"), "text")


def _columns_of(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, from rows made by :func:`_with_rest`."""
    return [F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not, by a model of all labelled ones."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(_with_rest(docs), model).where("toxicity < 0.5").select(*_columns_of(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that of the smallest id."""
    return near_duplicates.keep_one_of_each_group(docs, shingle=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ten words from the benchmark."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(_with_rest(docs), items)
    return found.where(F.size("hits") == 0).select(*_columns_of(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars``, where there is one, brought up to date."""
    masked = pii.mask_personal_data(docs, pii.train(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def _written(spark: SparkSession, docs: DataFrame, sf_dir: str, stages: list) -> Iterator[tuple[str, str]]:
    """The name of each stage and the folder that holds what it keeps.

    A stage's folder goes as soon as the next stage is written.
    """
    earlier = None
    for name, stage in stages:
        written = scratch_location(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
        if earlier:
            discard_scratch(spark, earlier)
        earlier = written
        yield name, written


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *_, (_, packed) = _written(spark, docs, sf_dir, STAGES)
    return spark.read.parquet(packed)


def token_budget(spark: SparkSession, sf_dir: str, by: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """``step, stage, n_documents, n_tokens`` and the columns ``by``: what each stage keeps of every kind of document.

    Step 0 is the ``documents`` table itself. Packing is left out, as it keeps all
    tokens. A kind of which a stage keeps nothing has no row for it. Tokens are
    counted for the raw texts, and again once personal data is masked; in
    between, documents only go.
    """
    def count(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        return with_token_counts(docs, tokenizer_path("byte_bpe_50k.json"), BUDGET_COLUMN)

    stages = [("documents", count), *STAGES[:-1]]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    budgets = []
    for step, (name, written) in enumerate(_written(spark, docs, sf_dir, stages)):
        kept = spark.read.parquet(written)
        if name == "personal_data":
            # From the stored texts: while masking, each task would need a second Python worker.
            kept = count(spark, kept, sf_dir)
        kept = kept.groupBy(*by).agg(F.count("*").alias("n_documents"), F.sum(BUDGET_COLUMN).alias("n_tokens"))
        # Computed now, because the stage's folder goes.
        budgets.append(kept.select(F.lit(step).alias("step"), F.lit(name).alias("stage"), *by, "n_documents", "n_tokens").checkpoint())
    discard_scratch(spark, written)
    return reduce(DataFrame.union, budgets)
