"""Helpers for passthrough columns and for identifying, filtering and sampling documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, struct, xxhash64

from maitre.llm.bloom import BloomFilter
from maitre.operators.joins import skew_join
from maitre.runtime.scratch import materialize
from maitre.runtime.sizes import estimate_size_bytes, fits_one_task, is_broadcastable

ID_ONLY = ("doc_id",)

# Minimum amount of text that justifies the overhead of a separate task.
_MIN_TASK_BYTES = 400_000


def pack_columns(
    docs: DataFrame, keep: Sequence[str], *columns: str | Column
) -> DataFrame:
    """Select ``columns`` (default ``text``) and pack the ``keep`` columns into a ``kept`` struct.

    Nesting the passthrough columns prevents name collisions.
    """
    return docs.select(
        struct(*map(_quote_identifier, keep)).alias("kept"), *(columns or ["text"])
    )


def unpack_columns(df: DataFrame) -> DataFrame:
    """Flatten ``kept`` into leading columns. Top-level columns override fields of the same name."""
    result_cols = df.drop("kept").columns
    kept_cols = [
        name
        for name in df.schema["kept"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(f"kept.{_quote_identifier(name)}" for name in kept_cols), *result_cols
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across cores, since a scan cannot split a single row group."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, estimate_size_bytes(df) // _MIN_TASK_BYTES)
    if fits_one_task(df) and 0 < len(df.inputFiles()) < num_partitions / 2:
        return df.repartition(num_partitions)
    return df


def document_fingerprint() -> Column:
    """Build an ``identity`` key that distinguishes documents even with null or duplicate ids.

    Duplicate rows have the same key.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("identity")


def split_candidates(
    docs: DataFrame, fingerprints: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``identity`` and split ``docs`` into possible matches and definite non-matches.

    Only possible matches need to be joined with ``fingerprints``, so the rest are never shuffled.
    ``fingerprints`` must have an ``identity`` column and should be materialized.
    """
    keyed_docs = docs.withColumn("identity", document_fingerprint())
    if is_broadcastable(fingerprints):
        return keyed_docs, keyed_docs.limit(0)
    key = xxhash64("identity")
    bloom = BloomFilter(fingerprints, key)
    return bloom.passed(keyed_docs, key), bloom.stopped(keyed_docs, key)


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Remove the rows of ``docs`` whose ``identity`` appears in ``exclusions``."""
    exclusions = materialize(exclusions.select("identity").distinct())
    candidates, unmatched = split_candidates(
        pack_columns(docs, docs.columns, "doc_id", "text"), exclusions
    )
    remaining = skew_join(candidates.drop("text"), exclusions, "identity", "left_anti")
    return unpack_columns(remaining.select("kept").union(unmatched.select("kept")))


def sample_per_label(df: DataFrame, label_col: str, sample_size: int) -> DataFrame:
    """Take a hash-based stratified sample of about ``sample_size`` rows per non-null label.

    Labels with fewer rows are included in full.
    """
    label_counts = materialize(
        df.filter(col(label_col).isNotNull()).groupBy(label_col).count()
    )
    is_sampled = pmod(xxhash64(*df.columns), col("count")) < sample_size
    return (
        skew_join(df, label_counts, label_col, "inner").filter(is_sampled).drop("count")
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
