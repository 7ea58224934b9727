"""Unique key conflict resolution and id generation with the semantics of row-by-row inserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnotnull,
    lit,
    raise_error,
    struct,
    try_add,
    when,
)

from maitre.operators.joins import filter_to_requested_keys, skew_join


def with_key_owner(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    position: str,
    eligible: str = "true",
    value_columns: Sequence[str] = (),
) -> DataFrame:
    """Determine which row owns each unique key when rows are inserted in ``position`` order.

    A key is owned by its existing row with the lowest id, or otherwise by the first incoming row
    that satisfies ``eligible``. A null key has no owner. Two columns are added to ``incoming``:

    - ``holder``: a struct of ``is_new``, ``rank`` (the existing id or the incoming position) and
      ``value_columns``, or null if the key has no owner;
    - ``taken``: whether the key was already owned before this row.
    """

    def select_candidates(rows: DataFrame, is_new: bool, rank: str) -> DataFrame:
        owner = struct(
            lit(is_new).alias("is_new"), expr(rank).alias("rank"), *value_columns
        )
        return rows.select(*keys, owner.alias("holder"))

    existing_candidates = select_candidates(
        existing, False, "id" if "id" in existing.columns else "0L"
    )
    existing_candidates = filter_to_requested_keys(existing_candidates, incoming, keys)
    new_candidates = select_candidates(incoming.filter(eligible), True, position)
    owners = (
        existing_candidates.unionByName(new_candidates)
        .groupBy(*keys)
        .agg(F.min("holder").alias("holder"))
    )
    is_taken = expr(f"coalesce(NOT holder.is_new OR holder.rank < {position}, false)")
    return skew_join(incoming, owners, keys).withColumn("taken", is_taken)


def max_id(table: DataFrame, column: str = "id") -> Column:
    """Return the maximum id in ``table`` as a scalar subquery, or 0 if there is none."""
    return table.selectExpr(f"coalesce(max({column}), 0L)").scalar()


def new_id(offset: str, base_id: Column) -> Column:
    """Return ``base_id + offset``, failing the job on 64-bit overflow instead of wrapping."""
    overflow_error = raise_error("No 64-bit id is left for a new row")
    return when(isnotnull(offset), coalesce(try_add(base_id, offset), overflow_error))
