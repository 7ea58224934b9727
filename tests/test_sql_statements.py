"""Tests that each restaurant job with a companion ``.sql`` file matches that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

import maitre
from maitre import jobs
from maitre.reports import dishes
from maitre.schemas import SCHEMAS
from tests.support.awkward import LOW_LIMITS
from tests.support.tables import bag, run_sql, write_tables

STATEMENTS = {
    path.stem: path.read_text(encoding="utf-8")
    for path in sorted(Path(maitre.__file__).parent.glob("*/*.sql"))
    if path.parent.name != "llm"
}


def run_job(spark, folder: str, name: str) -> pa.Table:
    return getattr(jobs, name)(spark, folder).toArrow()


def assert_matches_sql(actual: pa.Table, folder: str, name: str) -> None:
    expected = run_sql(folder, STATEMENTS[name])
    assert actual.column_names == expected.column_names
    assert bag(actual.to_pylist()) == bag(expected.to_pylist())


@pytest.fixture(scope="module", params=["sample", "awkward"])
def runs(request, spark):
    """Yield the input directory and a future for each selected job.

    Jobs run concurrently because a single job leaves cores idle.
    """
    folder = request.getfixturevalue(f"{request.param}_dir")
    session = spark.newSession()
    for config_key, value in LOW_LIMITS.items() if request.param == "awkward" else ():
        session.conf.set(config_key, value)
    test_items = [item for item in request.session.items if "runs" in item.fixturenames]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    pool = ThreadPoolExecutor(4)
    yield folder, {
        name: pool.submit(run_job, session, folder, name) for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(runs, name):
    folder, futures = runs
    assert_matches_sql(futures[name].result(), folder, name)


@pytest.mark.parametrize("name", STATEMENTS)
def test_reference_sql_returns_rows_for_edge_case_data(awkward_dir, name):
    assert run_sql(awkward_dir, STATEMENTS[name]).num_rows > 0


@pytest.mark.parametrize("long_recipe", [0, 1])
def test_long_recipe_threshold_does_not_affect_consumption(
    spark, awkward_dir, monkeypatch, long_recipe
):
    monkeypatch.setattr(dishes, "LONG_RECIPE", long_recipe)
    name = "ingredient_consumption"
    assert_matches_sql(run_job(spark, awkward_dir, name), awkward_dir, name)


def test_counts_null_and_duplicate_primary_keys(spark, tmp_path):
    waiters = [(1,), (1,), (1,), (2,), (None,), (None,)]
    folder = write_tables(tmp_path, dict.fromkeys(SCHEMAS, ()) | {"waiter": waiters})
    violation_counts = run_job(spark, folder, "check_primary_keys")
    assert ("waiter", "id", 2, 3) in bag(violation_counts.to_pylist())
    assert_matches_sql(violation_counts, folder, "check_primary_keys")
