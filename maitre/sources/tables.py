"""Reads tables with their declared schemas, without schema inference."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from maitre.runtime.files import SharedPath
from maitre.schemas import SCHEMAS


class TableFolder:
    """A read-only directory with one Parquet file or subdirectory ``<table>.parquet`` per table.

    Declared columns that are missing from the files are read as null.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self._spark.read.schema(SCHEMAS[name])
            self._opened[name] = reader.parquet(self.input_path(name))
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        if name in self._opened:
            return True
        return (
            name in SCHEMAS and SharedPath(self._spark, self.input_path(name)).exists()
        )

    def input_path(self, name: str) -> str:
        """Return the path to a table's Parquet data."""
        return f"{self._folder}/{name}.parquet"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame as a literal in the query plan, so no Python worker is needed."""
    rows_json = json.dumps(list(rows), default=str)
    parsed = from_json(lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return spark.range(0, 1, 1, 1).select(inline(parsed))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_literal_df(spark, [], schema).limit(0)
