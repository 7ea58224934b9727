"""SQL constraint checks. Each returns the violations, or no rows if the table is valid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from maitre.functions.keys import key_length
from maitre.functions.rules import first_violation


def find_null_values(table: DataFrame, column: str) -> DataFrame:
    """NOT NULL: return the rows where ``column`` is null."""
    return table.filter(f"{column} IS NULL")


def find_duplicate_keys(
    table: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """UNIQUE: return the duplicate keys, with ``row_count`` and any extra aggregates.

    A key containing a null is never treated as a duplicate.
    """
    non_null_rows = table.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return _count_rows(non_null_rows, keys, *extra_aggs).filter("row_count > 1")


def find_primary_key_violations(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """PRIMARY KEY: return invalid keys with ``problem`` (NULL_KEY or REPEATED) and ``row_count``."""
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    violation = first_violation({"NULL_KEY": has_null, "REPEATED": "row_count > 1"})
    checked_keys = _count_rows(table, keys).select(
        *keys, violation.alias("problem"), "row_count"
    )
    return checked_keys.filter("problem IS NOT NULL")


def count_children(child: DataFrame, column: str) -> DataFrame:
    """Return each parent ``id`` referenced by ``child.column``, with its child ``row_count``."""
    return _count_rows(
        child.selectExpr(f"{column} AS id").filter("id IS NOT NULL"), ["id"]
    )


def find_foreign_key_violations(
    child: DataFrame, column: str, parent: DataFrame
) -> DataFrame:
    """FOREIGN KEY: return each ``id`` in ``child.column`` not in ``parent``, with ``row_count``."""
    return count_children(child, column).join(parent, "id", "left_anti")


def find_blocked_deletes(
    parents: DataFrame, child: DataFrame, column: str
) -> DataFrame:
    """ON DELETE RESTRICT: return the ``parents`` still referenced, with the child ``row_count``."""
    return parents.join(count_children(child, column), "id")


def find_length_violations(table: DataFrame, column: str, max_length: int) -> DataFrame:
    """VARCHAR(n): return the rows where ``column`` exceeds ``max_length``, with ``text_length``."""
    return table.withColumn("text_length", key_length(column)).filter(
        f"text_length > {max_length}"
    )


def _count_rows(
    table: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return table.groupBy(*keys).agg(count("*").alias("row_count"), *extra_aggs)
