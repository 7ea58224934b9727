"""Tests that each corpus job with a companion ``.sql`` file matches DuckDB's result for it."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from maitre.llm import jobs
from tests.llm.conftest import SCHEMA
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, generate_corrupted_text
from tests.support.tables import to_arrow_table, bag

STATEMENTS = {
    path.stem: path.read_text(encoding="utf-8")
    for path in sorted(Path(jobs.__file__).parent.glob("*.sql"))
}


@pytest.fixture(scope="module")
def jumbled_dir(tmp_path_factory) -> str:
    """Write corrupted texts, truncated copies and benchmark items sliced from the same texts."""
    rng = random.Random(0)
    originals = [
        generate_corrupted_text(seed, rng.randrange(300)) for seed in range(200)
    ]
    copies = [text[rng.randrange(len(text) // 3 + 1) :] for text in originals[:100] * 2]
    texts = [*originals, *copies, *(doc.text for doc in EDGE_CASE_DOCS)]
    items = [text[rng.randrange(50) : rng.randrange(200)] for text in originals[50:150]]
    tables = {
        "documents": to_arrow_table((Doc(*row) for row in enumerate(texts)), SCHEMA),
        "benchmark": to_arrow_table(
            enumerate([*items, None]), "item_id bigint, text string"
        ),
    }
    data_dir = tmp_path_factory.mktemp("jumbled")
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["larger_sample_dir", "jumbled_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(request, spark, tables, name):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(STATEMENTS[name]).to_arrow_table()
    actual = getattr(jobs, name)(spark, data_dir)
    assert actual.columns == expected.column_names
    assert bag(actual) == bag(expected.to_pylist())
