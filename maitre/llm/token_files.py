"""Reads and writes a corpus as Simple-8b packed token ids, sorted by document id.

A corpus folder contains two tables. ``shards`` has one row per document: its ``shard``, its token
``offset`` within the shard, ``n_tokens``, the packed ``words`` (little-endian, 64 bits each) and
``block_offsets``, the word offset of each 256-token block. ``index`` stores each shard's offset in
the global token stream and is written last. Both tables are Parquet, so writes use Spark's commit
protocol on any file system, and a failed task leaves no partial output.
"""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)

from maitre.llm import simple8b
from maitre.llm.arrays import sizes_to_bounds, to_list_array
from maitre.llm.tasks import SLICE_BYTES, slice_batches, ship_library
from maitre.llm.tokenizing import worker_encoder
from maitre.llm.words import text_bytes

_SHARD_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, "
    "words binary, block_offsets array<int>"
)
_INDEX_SCHEMA = "shard int, shard_start bigint"

# The encoder's word cache is scanned once per slice, so larger slices amortize the cost.
_SLICE_BYTES = 2_000_000


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new folder in ``doc_id`` order.

    ``tokenizer_file`` is read on the driver. Null or empty text produces only the end id. Every row
    is written, including duplicates. Null ids sort first, and rows with the same id are ordered by
    a hash of their text. An empty input produces an empty corpus.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = worker_encoder(tokenizer_json)
        tokens_written = 0
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            ids, bounds = encoder.encode(batch["text"].cast(pa.string()))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            block_bounds, doc_block_bounds = simple8b.split_into_blocks(bounds)
            words, offsets = simple8b.encode(ids, block_bounds)
            doc_word_bounds = offsets[doc_block_bounds]
            relative_offsets = offsets[:-1] - np.repeat(
                doc_word_bounds[:-1], np.diff(doc_block_bounds)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "offset": tokens_written + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "words": _to_binary_array(
                        words.astype("<u8", copy=False), doc_word_bounds
                    ),
                    "block_offsets": to_list_array(
                        relative_offsets.astype(np.int32), doc_block_bounds
                    ),
                }
            )
            tokens_written += len(ids)

    ship_library(spark)
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    # Lets heavily duplicated rows span shards. Unlike a random salt, it is stable across retries.
    texts = texts.withColumn("origin", spark_partition_id())
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, _SHARD_SCHEMA)
    )
    shards.write.parquet(f"{folder}/shards", compression="zstd")

    # There is only one row per shuffle partition, so an unpartitioned window is safe.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_sizes = (
        _read_shards(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    shard_start = coalesce(F.sum("tokens").over(preceding_shards), lit(0)).alias(
        "shard_start"
    )
    shard_sizes.select("shard", shard_start).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the end id.
    """

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "words", SLICE_BYTES):
            data, _ = text_bytes(batch["words"].cast(pa.binary()))
            ids = simple8b.decode(data.view("<u8"), np.uint32).astype("<u4", copy=False)
            bounds = sizes_to_bounds(batch["n_tokens"].to_numpy())
            if len(ids) != bounds[-1]:
                raise ValueError(
                    f"A shard of {folder} is damaged: its words and counts disagree"
                )
            yield batch.drop_columns("words").append_column(
                "ids", _to_binary_array(ids, bounds)
            )

    ship_library(spark)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    return (
        _read_shards(spark, folder)
        .join(broadcast(index), "shard")
        .selectExpr("doc_id", "shard_start + offset AS start", "n_tokens", "words")
        .mapInArrow(
            decode_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
