"""The operators on the tables of a folder, each with the settings used in production.

Every function takes the session and a folder of Parquet tables and returns one
row per document (or per piece, query or conversation) with a digest of what the
operator found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import (chat, decontamination, licences, line_rules, near_duplicates, neighbours, packing, pii, quality,
                          search, token_store, toxicity)
from ratewise.llm.tokens import tokenizer_path
from ratewise.session import scratch_location


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    """A fifth of all documents, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model of the labelled ones that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~_held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "offending")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, by a model of the labelled ones that are not held out."""
    scored = quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~_held_out()))
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
                         F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of ten words from the benchmark."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, _table(spark, folder, "benchmark"))
    n_hit = F.aggregate(F.transform("hits", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)),
                        F.lit(0).cast("bigint"), lambda a, b: a + b)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and places of pattern matches, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.train(docs))

    def place(span: Column) -> Column:
        kind, start = F.split_part(span, F.lit(":"), F.lit(1)), F.split_part(span, F.lit(":"), F.lit(2)).cast("long")
        return F.struct(start.alias("start"), F.array_position(F.array(*map(F.lit, pii.KINDS)), kind).alias("kind"), span.alias("span"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span.startswith(f"{kind}:"))).cast("bigint").alias(f"n_{kind}")

    spans = F.transform(F.array_sort(F.transform(F.concat("base", "added"), place)), lambda s: s["span"])
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
                        F.array_join(spans, ",").alias("spans"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document, and whether it stays after its failing lines are removed."""
    judged = line_rules.clean_lines(_table(spark, folder, "documents").select("doc_id", "text"), keep_text=False)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "failed_lines")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of all documents' token ids, read back from a token store."""
    store = scratch_location(spark, "token-store")
    token_store.write_token_store(_table(spark, folder, "documents"), store, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_store.read_token_store(spark, store).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle=3, radius=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark text, by the weight of its terms."""
    return search.search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations without the snapshots of longer ones, as training texts."""
    return chat.render_chats(_table(spark, folder, "conversations"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document, with the best match of each."""
    found = licences.find_licences(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licences").alias("n_licences"), "licences")
