"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from maitre.runtime.scratch import materialize
from tests.llm.conftest import SCHEMA
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    replace_random_words,
    generate_text,
    words,
)
from tests.support.tables import to_arrow_table, bag

CLEAN_DOCS = [
    Doc(n, generate_text(n, 80, lang), lang, lang)
    for n, lang in enumerate(["north", "south"] * 10)
]
DIRTY_DOCS = [
    Doc(100, "日本語 の 文章", None),
    Doc(101, replace_random_words(words(0, 80), 0, 1)),
    Doc(102, f"{generate_text('host', 50)} {generate_text('question', 12)}"),
]


@pytest.fixture
def folder(tmp_path) -> str:
    benchmark = to_arrow_table(
        [(1, generate_text("question", 12))], "item_id bigint, text string"
    )
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    pq.write_table(to_arrow_table([], SCHEMA), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_outputs_expected_documents(spark, documents, folder, no_broadcasts):
    docs_df = documents(CLEAN_DOCS + DIRTY_DOCS + EDGE_CASE_DOCS)
    stage_id_counts = [
        Counter(doc.doc_id for doc in CLEAN_DOCS + DIRTY_DOCS + EDGE_CASE_DOCS)
    ]
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert (docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS) == (
            name != "token_output"
        )
        stage_id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    raw, language_filtered, deduplicated, decontaminated, mixed, exported = (
        stage_id_counts
    )
    assert {100, 9001, 9002, 9003, 9004, None} <= (raw - language_filtered).keys()
    assert language_filtered - deduplicated == Counter([101, 9011])
    assert deduplicated - decontaminated == Counter([102])
    assert decontaminated.keys() >= {
        doc.doc_id for doc in CLEAN_DOCS + EDGE_CASE_DOCS[8:]
    }
    assert {mixed[doc.doc_id] for doc in CLEAN_DOCS} <= {2, 3, 4}
    assert exported == mixed


def test_decontamination_filters_by_text_not_doc_id(spark, documents, folder):
    contaminated_docs = [
        Doc(doc_id, generate_text("question", 12)) for doc_id in (None, 9012)
    ]
    filtered_df = corpus_pipeline.drop_contaminated(
        spark, documents(EDGE_CASE_DOCS + contaminated_docs), folder
    )
    assert bag(filtered_df) == bag(EDGE_CASE_DOCS)


def test_language_filter_without_labels_keeps_texts_with_letters(
    spark, documents, folder
):
    docs_df = documents([Doc(1, "some words", None), Doc(2, "123", None)])
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs_df, folder)
    assert bag(filtered_df, "doc_id") == bag([(1,)])


def test_handles_empty_corpus(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    ]
