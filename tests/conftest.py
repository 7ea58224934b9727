import os
from collections.abc import Callable
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrame, SparkSession

from maitre.runtime.session import build_session
from maitre.sources import warehouse
from tests.support.awkward import LOW_LIMITS, generate_edge_case_tables
from tests.support.plans import count_scanned_rows
from tests.support.tables import to_arrow_table, write_tables

# Each example runs several Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from Python rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(
        to_arrow_table(rows, schema), schema
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "awkward"])
def source_dir(request, configure) -> str:
    """Provide the sample tables, then the edge-case tables with limits that force hot-key splits."""
    if request.param == "awkward":
        configure(LOW_LIMITS)
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def scanned_for(monkeypatch) -> Callable[[str], list[int]]:
    """Return a function that spies on a table, appending each write's scanned row count to a list."""

    def track_scanned_rows(table_name: str) -> list[int]:
        row_counts, original_save = [], warehouse._save

        def save_spy(df, entry, path):
            if Path(path).parent.name == table_name:
                row_counts.append(count_scanned_rows(df))
            original_save(df, entry, path)

        monkeypatch.setattr(warehouse, "_save", save_spy)
        return row_counts

    return track_scanned_rows
