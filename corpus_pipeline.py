"""Five-stage pipeline that converts raw documents into packed training tokens.

Each stage takes a session, the previous stage's output and the source directory. All stages except
the last return only the ``documents`` columns and drop any others. Empty input produces empty
output at every stage, and texts are never truncated.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from maitre.cli import main
from maitre.llm.decontamination import find_benchmark_overlap
from maitre.llm.documents import document_fingerprint, exclude_documents
from maitre.llm.jobs import export_tokens, read_table
from maitre.llm.language import identify_languages, train_language_model
from maitre.llm.mixing import mix_sources
from maitre.llm.near_duplicates import drop_near_duplicates
from maitre.runtime.scratch import scratch_scope, new_scratch_path

__all__ = ["run"]

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.65


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a low language ID score, using a model trained on their ``lang`` labels.

    Null texts and texts without letters are dropped. A null ``lang`` or id does not exclude a row,
    and duplicates are preserved. If there are no labels to train on, any text with letters is kept.
    """
    model = train_language_model(docs)
    is_confident = col("score") >= (MIN_LANGUAGE_SCORE if model.languages else 0)
    scored_df = identify_languages(docs, model, keep=DOCUMENT_COLUMNS)
    return scored_df.filter(is_confident & (col("n_words") > 0)).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest id in each cluster.

    Null ids sort last, duplicate rows collapse to one, and texts without words never match.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ten-word n-gram of a benchmark item, or an entire shorter item.

    Each row is filtered on its own text, regardless of its id. Null and empty texts are kept.
    """
    texts_df = docs.select(document_fingerprint(), "text")
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    overlap_df = find_benchmark_overlap(texts_df, benchmark_df, keep=["identity"])
    return exclude_documents(
        docs.select(DOCUMENT_COLUMNS), overlap_df.filter("n_hit > 0")
    )


def rebalance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same word count with temperature-scaled source weights, one row per sample.

    Large sources may be downsampled, and documents from small sources may be repeated with the
    same id. A null source is treated as a separate source, and texts without words are dropped.
    """
    return mix_sources(docs, keep=DOCUMENT_COLUMNS).select(DOCUMENT_COLUMNS)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids and return its position and checksum, read back from the files.

    Duplicate rows are all written, null ids sort first, and a null text yields only the end token.
    """
    return export_tokens(docs, token_dir)


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", rebalance_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's report.

    Each stage's output is written as Parquet under the stage name and read by the next stage. Token
    files are written to ``tokens``. ``output_dir`` defaults to a new shared scratch directory.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        options = {"token_dir": f"{base_dir}/tokens"} if stage is write_tokens else {}
        with scratch_scope(spark):
            stage(spark, docs, sf_dir, **options).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    main(jobs=sys.modules[__name__])
