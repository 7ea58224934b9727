"""Corpus jobs that read the ``documents``, ``benchmark`` and ``labels`` tables from a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    sort_array,
    transform,
)

from maitre.llm import quality
from maitre.llm.decontamination import find_benchmark_overlap
from maitre.llm.language import identify_languages, train_language_model
from maitre.llm.licenses import find_licenses
from maitre.llm.minhash import MinHash
from maitre.llm.mixing import mix_sources
from maitre.llm.near_duplicates import group_near_duplicates
from maitre.llm.repeats import remove_repeats
from maitre.llm.secret_scanning import PATTERNS, RANDOM, find_secrets
from maitre.llm.token_files import read_token_files, write_token_files
from maitre.llm.toxicity import score_toxicity, train_toxicity_model
from maitre.runtime.scratch import materialize, new_scratch_path

__all__ = [
    "benchmark_overlap",
    "language_id",
    "license_scan",
    "near_duplicates",
    "quality_verdicts",
    "repeated_text",
    "secret_scan",
    "source_mixture",
    "token_export",
    "toxicity_scores",
]

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words in each document that match a ten-word window of a benchmark item.

    ``items_sha256`` is the hash of the matched item ids, sorted as strings and joined with commas.
    """
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        expr("n_hit > 0 AS contaminated"),
    )


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the credentials in each document as comma-separated ``kind:start:end`` spans.

    The counts and ``base_sha256`` cover only pattern matches, which depend on the document alone.
    ``spans`` also includes random-looking tokens.
    """

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span.kind == kind)).cast("bigint")

    pattern_matches = F.filter("secrets", lambda span: span.kind != RANDOM)
    return find_secrets(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            count_secrets(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in PATTERNS
        ),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    scores = score_toxicity(docs, train_toxicity_model(docs, labels.filter(~held_out)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents at 80% four-word shingle similarity and flag the first per group as kept."""
    docs = read_table(spark, source_dir, "documents")
    groups = group_near_duplicates(docs, minhash=MinHash(shingle_words=4))
    return groups.withColumnRenamed("is_first", "kept")


def token_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the documents as packed token ids and return their offsets in the output files."""
    return export_tokens(
        read_table(spark, source_dir, "documents"), output_dir, tokenizer_file
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files, and read back each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    The ``TOKENIZER_DIR`` environment variable sets the directory of the default tokenizer.
    """
    spark = docs.sparkSession
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(docs, token_dir, tokenizer_file, END_ID)
    return (
        read_token_files(spark, token_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def repeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate lines and passages across the corpus, keeping the first occurrence."""
    return remove_repeats(read_table(spark, source_dir, "documents"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resample the corpus at the same size, downweighting large sources, with one row per draw."""
    return mix_sources(read_table(spark, source_dir, "documents"))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the license texts and notices in each document, and the most restrictive category."""
    return find_licenses(read_table(spark, source_dir, "documents"))


def quality_verdicts(
    spark: SparkSession, source_dir: str, policy: int = quality.CURRENT_POLICY
) -> DataFrame:
    """Materialize document quality metrics and evaluate them against the given policy version.

    ``base_failed`` flags documents that are too short or too repetitive under every version.
    """
    metrics = materialize(
        quality.compute_quality_metrics(read_table(spark, source_dir, "documents"))
    )
    evaluated = quality.apply_policy(metrics, policy).withColumn(
        "base_failed", ~quality.passes_policy(quality.BASE_POLICY)
    )
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        *base_cols, "base_failed", "kept", "failures", "failed_rules"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
