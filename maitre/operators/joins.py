"""Skew-tolerant joins and lookups."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import IntegralType, StringType

from maitre.operators.key_filter import should_split, split_by_keys
from maitre.runtime.sizes import estimate_size_bytes, fits_one_task, is_broadcastable

# Maximum number of range predicates used to cover a batch's integer keys.
_MAX_RANGES = 64


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    condition: str = "true",
) -> DataFrame:
    """Join on the shared ``keys`` so that adaptive query execution (AQE) can split a hot key.

    Spark splits a skewed join only if both inputs come directly from a shuffle and no later step
    relies on their partitioning, which rules out the common case of an aggregated right side.
    Joining on ``least(key, key)``, which equals the key, hides the partitioning from the optimizer
    before and after the join. Small inputs are still broadcast. Null keys never match, and the
    result keeps the left side's key columns.

    If a single key may make up nearly all of ``left``, materialize ``right`` first. If AQE switches
    to a broadcast join only after the shuffle, it reads that single partition in one task.
    """
    aliases = {
        key: f"_right_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    terms = [
        f"least({key}, {key}) = least({alias}, {alias})"
        for key, alias in aliases.items()
    ]
    join_condition = expr(" AND ".join([*terms, f"({condition})"]))
    # least() also stops Spark from inferring these filters, which drop null keys pre-shuffle.
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in aliases)
    if how in ("inner", "semi", "left_semi"):
        left = left.filter(keys_not_null)
    right = right.filter(keys_not_null).withColumnsRenamed(aliases)
    return left.join(right, join_condition, how).drop(*aliases.values())


def look_up(requests: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Left-join ``requests`` to each of the ``lookups``, with nulls for unmatched keys.

    Each keyword names a join key and supplies a DataFrame with at most one row per key value.
    """
    enriched = requests
    for key, lookup_df in lookups.items():
        enriched = skew_join(
            enriched, filter_to_requested_keys(lookup_df, requests, [key]), key
        )
    return enriched


def filter_to_requested_keys(
    lookup_df: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table or per-key aggregate to the keys present in ``requests``.

    Spark pushes this filter down to the scan, so a batch never shuffles all of a larger table. If
    the requests are too large to broadcast, some unrequested keys remain, each with all its rows.
    If they are larger than ``lookup_df``, filtering costs more than it saves and is skipped.
    """
    keys_df = requests.select(*keys)
    if is_broadcastable(lookup_df):
        return lookup_df
    if is_broadcastable(keys_df):
        return lookup_df.join(keys_df.distinct(), list(keys), "left_semi")
    if estimate_size_bytes(keys_df) < estimate_size_bytes(lookup_df) and should_split(
        lookup_df, keys_df
    ):
        lookup_df, _ = split_by_keys(lookup_df, keys_df)
    return lookup_df


def filter_to_batch_range(
    table: DataFrame, batch: DataFrame, column: str, margin: int = 0
) -> DataFrame:
    """Filter ``table`` to the range of ``column`` in ``batch``, plus or minus ``margin``.

    The bounds are literals, so Parquet statistics can skip files irrelevant to a recent batch.
    The column must be numeric or a string. For a large table, wide gaps between the batch's integer
    values are also excluded, so one old key does not pull in every row after it.
    """
    min_max = F.min(column), F.max(column)
    low, high = batch.agg(*min_max).first()
    ranges = [(low, high)]
    if isinstance(low, int) and low < high and not fits_one_task(table):
        bucket = expr(f"{column} DIV {(high - low) // _MAX_RANGES + 1}L")
        bucket_bounds = batch.dropna(subset=column).groupBy(bucket).agg(*min_max)
        ranges = [row[1:] for row in bucket_bounds.collect()]
    if margin and low is not None:
        ranges = [(low - margin, high + margin) for low, high in ranges]
    predicates = (col(column).between(lit(low), lit(high)) for low, high in ranges)
    return table.filter(reduce(or_, predicates))


def filter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``table`` to ``keys_df``, pruning the scan by key range where possible."""
    leading_key = keys_df.schema[0]
    if isinstance(
        leading_key.dataType, IntegralType | StringType
    ) and not fits_one_task(table):
        table = filter_to_batch_range(table, keys_df, leading_key.name)
        if not is_broadcastable(keys_df) and should_split(table, keys_df):
            table, _ = split_by_keys(table, keys_df)
    return skew_join(table, keys_df, keys_df.columns, "left_semi")


def deduplicate_by_key(table: DataFrame, key: str, **columns: str) -> DataFrame:
    """Deduplicate ``table`` for lookups, keeping the lowest-id row's values per non-null ``key``.

    ``columns`` maps output column names to source columns.
    """
    aggregates = [
        expr(f"min_by({column}, id) AS {name}") for name, column in columns.items()
    ]
    return table.filter(f"{key} IS NOT NULL").groupBy(key).agg(*aggregates)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
