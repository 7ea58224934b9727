"""Tests the corpus jobs on sample tables against reference implementations and held-out labels."""

import zlib
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from maitre.cli import main
from maitre.llm import jobs
from tests.llm.brute_force import (
    SECRET_PATTERNS,
    find_benchmark_hits,
    find_connected_components,
    compute_text_metrics,
    find_pattern_spans,
)
from tests.llm.conftest import SCHEMA
from tests.llm.corpus import WORD_BPE_PATH, Doc
from tests.support.tables import to_arrow_table, bag, collect_rows


@pytest.fixture(scope="module")
def stored(larger_sample_dir):
    return lambda name: pq.read_table(
        Path(larger_sample_dir, f"{name}.parquet")
    ).to_pylist()


@pytest.fixture(scope="module")
def docs(stored) -> list[Doc]:
    return sorted(Doc(**row) for row in stored("documents"))


@pytest.fixture
def run(spark, larger_sample_dir):
    return lambda job: sorted(
        collect_rows(job(spark, larger_sample_dir)), key=lambda row: row["doc_id"]
    )


def compute_digest(parts) -> str:
    return sha256(",".join(parts).encode()).hexdigest()


def test_benchmark_overlap(run, docs, stored):
    items = [(row["item_id"], row["text"]) for row in stored("benchmark")]
    expected = [
        (
            doc_id,
            n_tokens,
            n_matched,
            len(item_ids),
            compute_digest(sorted(map(str, item_ids))),
            n_matched > 0,
        )
        for doc_id, n_tokens, n_matched, _, item_ids in find_benchmark_hits(docs, items)
    ]
    assert any(row[-1] for row in expected) and bag(run(jobs.benchmark_overlap)) == bag(
        expected
    )


def test_secret_scan(run, docs):
    for row, doc in zip(run(jobs.secret_scan), docs, strict=True):
        spans = [":".join(map(str, span)) for span in find_pattern_spans(doc.text)]
        assert row["base_sha256"] == compute_digest(spans) and set(spans) <= set(
            row["spans"].split(",")
        )
        for secret_type in SECRET_PATTERNS:
            assert row[f"n_{secret_type}"] == sum(
                span.startswith(secret_type) for span in spans
            )


def test_language_id(run, docs):
    rows = run(jobs.language_id)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    is_correct = [
        row["lang_pred"] == doc.lang for row, doc in zip(rows, docs) if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.99


def test_toxicity_scores(run, stored):
    rows = run(jobs.toxicity_scores)
    labels = {row["doc_id"]: row["toxic"] for row in stored("labels")}
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    confusion_matrix = bag(
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 10 * confusion_matrix[0, 1]
    )


def test_near_duplicates(run, docs):
    expected = [
        (*row, row[0] == row[2]) for row in find_connected_components(docs, size=4)
    ]
    assert bag(run(jobs.near_duplicates)) == bag(expected)


def test_token_export(run, docs):
    encodings = Tokenizer.from_file(str(WORD_BPE_PATH)).encode_batch(
        [doc.text for doc in docs]
    )
    token_ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(
        (doc.doc_id for doc in docs),
        offsets,
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert bag(run(jobs.token_export)) == bag(expected)


def test_repeated_text(run, docs):
    seen = set()
    for row, doc in zip(run(jobs.repeated_text), docs, strict=True):
        assert len(row["text"]) + row["n_removed_chars"] == len(doc.text)
        assert row["removed"] or doc.text not in seen or len(doc.text.split()) < 100
        seen.add(doc.text)


def test_source_mixture(run, docs):
    sampled_tokens = sum(row["n_tokens"] for row in run(jobs.source_mixture))
    assert sampled_tokens == pytest.approx(
        sum(compute_text_metrics(doc.text)[0] for doc in docs), rel=0.02
    )


def test_quality_verdicts(run, docs, stored):
    labels = {row["doc_id"]: row["quality"] for row in stored("labels")}
    for row, doc in zip(run(jobs.quality_verdicts), docs, strict=True):
        n_words, *_, n_repeated = metrics = compute_text_metrics(doc.text)
        assert tuple(row.values())[1:7] == (
            *metrics,
            n_words < 50 or 2 * n_repeated > n_words,
        )
        if doc.doc_id in labels:
            assert row["kept"] == (labels[doc.doc_id] == 1 and not row["base_failed"])


def test_license_scan_via_cli(spark, larger_sample_dir, docs, output_dir):
    main(["license_scan", larger_sample_dir, "--save", output_dir], jobs)
    licensed_df = spark.read.parquet(output_dir).filter("category IS NOT NULL")
    docs_with_notice = [
        doc for doc in docs if "Licens" in doc.text or "rights reserved" in doc.text
    ]
    assert bag(licensed_df, "doc_id") == bag((doc.doc_id,) for doc in docs_with_notice)


@pytest.mark.parametrize("name", jobs.__all__)
def test_handles_corpus_of_blank_documents(spark, tmp_path, name):
    blank_docs = [Doc(1, None, None, None), Doc(2, ""), Doc(None, " \n")]
    tables = {
        "documents": to_arrow_table(blank_docs, SCHEMA),
        "benchmark": to_arrow_table(
            [("first", "two words")], "item_id string, text string"
        ),
        "labels": to_arrow_table(
            [(1, 1), (2, 0), (None, None)], "doc_id bigint, toxic int"
        ),
    }
    for table_name, table in tables.items():
        pq.write_table(table, tmp_path / f"{table_name}.parquet")
    expected = [] if name == "source_mixture" else [1, 2, None]
    assert bag(getattr(jobs, name)(spark, str(tmp_path)), "doc_id") == bag(
        zip(expected)
    )
