from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpus import Doc

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names used by the operators that could collide with input columns.
CONFLICTING_COLUMN_NAMES = """
    kept row identity Score n_words count start node digest removed failures position weight words
    hits secrets matches n_tokens component_id lang_pred toxic item_id shard a.b
""".split()


@pytest.fixture(scope="session")
def documents(frame) -> Callable[[Iterable[Doc]], DataFrame]:
    """Return a factory for multi-partition document DataFrames with conflicting extra columns."""

    def build_documents_df(docs: Iterable[Doc]) -> DataFrame:
        extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
        return (
            frame(map(tuple, docs), SCHEMA)
            .repartition(3)
            .checkpoint()
            .select("*", *extra_columns)
        )

    return build_documents_df


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable automatic broadcast joins so that small inputs exercise the large-input code paths."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
