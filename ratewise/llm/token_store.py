"""A folder of token ids with access to single documents.

Documents lie in ascending order of their ids in Parquet rows called blocks. A
block holds the zstandard frames of its documents one after another, compressed
each on its own with one dictionary that all share, and the offsets that find
them. ``dictionary`` holds that dictionary, ``shards`` the number of ids before
each written partition. Blocks carry the dictionary's SHA-256, and a reader
refuses one that was written with another dictionary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewise.llm.texts import slices
from ratewise.llm.tokens import TOGETHER_BYTES, encoder, shared_definition

BLOCK_BYTES = 4_000_000
DICTIONARY_BYTES = 65_536
# The dictionary learns from so many different texts of at most so many
# characters. A longer text gains next to nothing from a dictionary.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARS = 100_000

BLOCK_COLUMNS = ("shard int, start bigint, first_id bigint, last_id bigint, dictionary_hash string, id_bytes int, "
                 "doc_ids array<bigint>, n_tokens array<bigint>, offsets array<bigint>, frames binary")


def _serialized(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, dtype="<u4").astype(f"<u{width}").tobytes()


def _train_dictionary(docs: DataFrame, definition: str, width: int) -> bytes:
    """A dictionary from the ids of different whole texts, the smallest text hashes first.

    Its size follows the sample: an eighth of it, up to ``DICTIONARY_BYTES``. A
    sample too small for training is the dictionary itself.
    """
    texts = docs.where((F.length("text") > 0) & (F.length("text") <= SAMPLE_CHARS)).select(
        "text", F.xxhash64("text").alias("hash"))
    # Hashes are chosen first, so that only the texts of the sample are shuffled.
    chosen = texts.select("hash").distinct().orderBy("hash").limit(SAMPLE_DOCUMENTS)
    sample = texts.join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.min("text").alias("text")).orderBy("hash")
    encode = encoder(definition).encode
    samples = [_serialized(encode(row["text"]), width) for row in sample.toLocalIterator()]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:]


def write_token_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write the store to a new ``folder``.

    Null and empty texts have only the end id. Documents without an id come
    first, and those that share one are ordered by their text.
    """
    spark = docs.sparkSession
    definition = shared_definition(spark, tokenizer)
    width = 2 if max(encoder(definition.value).vocabulary_size, end_id + 1) <= 1 << 16 else 4
    narrow = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    trained = _train_dictionary(narrow, definition.value, width)
    digest = hashlib.sha256(trained).hexdigest()
    shared = spark.sparkContext.broadcast(trained)
    schema = to_arrow_schema(StructType.fromDDL(BLOCK_COLUMNS))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode_all
        compressor = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(shared.value) if shared.value else None)
        end = np.array([end_id], dtype="<u4").tobytes()
        shard, start = TaskContext.get().partitionId(), 0
        ids, counts, frames, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            present = [i for i in ids if i is not None]
            row = [shard, start, min(present, default=None), max(present, default=None), digest, width, ids, counts,
                   np.cumsum([0] + [len(f) for f in frames]), b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for part in slices(batch, "text", TOGETHER_BYTES):
                for key, tokens in zip(part.column("doc_id").to_pylist(), encode(part.column("text"))):
                    tokens += end
                    frame = compressor.compress(_serialized(tokens, width))
                    ids.append(key)
                    counts.append(len(tokens) // 4)
                    frames.append(frame)
                    size += len(frame)
                    if size >= BLOCK_BYTES:
                        yield block()
                        start += sum(counts)
                        ids, counts, frames, size = [], [], [], 0
        if ids:
            yield block()

    order = ["doc_id", F.xxhash64("text")]
    (narrow.repartitionByRange(*order).sortWithinPartitions(*order, "text")
     .mapInArrow(blocks, BLOCK_COLUMNS).write.parquet(f"{folder}/blocks"))
    spark.createDataFrame([(digest, trained)], "hash string, dictionary binary").coalesce(1).write.parquet(
        f"{folder}/dictionary")
    totals = (spark.read.parquet(f"{folder}/blocks").groupBy("shard")
              .agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("tokens")))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before")).write.parquet(
        f"{folder}/shards")


def read_token_store(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of all documents, or of those in ``doc_ids``.

    ``start`` counts the ids of all documents before, and ``ids`` are
    little-endian unsigned 32-bit integers. With ``doc_ids``, only blocks whose
    range can hold one are read, and only the frames asked for are decompressed.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    if doc_ids is not None:
        blocks = blocks.where(F.lit(False) if not doc_ids else F.col("last_id").isNotNull()
                              & (F.col("first_id") <= max(doc_ids)) & (F.col("last_id") >= min(doc_ids)))
    wanted = None if doc_ids is None else frozenset(doc_ids)
    row = spark.read.parquet(f"{folder}/dictionary").first()
    shared, digest = spark.sparkContext.broadcast(bytes(row["dictionary"])), row["hash"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(shared.value) if shared.value else None)
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if block["dictionary_hash"] != digest:
                    raise ValueError(f"block of shard {block['shard']} was written with another dictionary")
                starts = block["start"] + np.cumsum([0] + block["n_tokens"][:-1])
                found: list[tuple] = []
                for j, (key, n) in enumerate(zip(block["doc_ids"], block["n_tokens"])):
                    if wanted is None or key in wanted:
                        frame = block["frames"][block["offsets"][j]:block["offsets"][j + 1]]
                        ids = np.frombuffer(decompressor.decompress(frame), dtype=f"<u{block['id_bytes']}")
                        found.append((block["shard"], key, int(starts[j]), n, ids.astype("<u4").tobytes()))
                for k in range(0, len(found), 1000):
                    columns = zip(*found[k:k + 1000])
                    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                                     names=["shard", "doc_id", "local", "n_tokens", "ids"])

    decoded = blocks.mapInArrow(documents, "shard int, doc_id bigint, local bigint, n_tokens bigint, ids binary")
    # One row of twelve bytes for each partition that was written.
    shards = F.broadcast(spark.read.parquet(f"{folder}/shards"))
    return decoded.join(shards, "shard").select(
        "doc_id", (F.col("before") + F.col("local")).alias("start"), "n_tokens", "ids")
