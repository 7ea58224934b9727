"""Skew-tolerant running aggregates that spread each hot key across multiple tasks.

A plain window sends all rows of a key to one task. Here a hot key's rows are range-partitioned by
position into slices. Each slice is aggregated independently, and one extra carry-in row supplies
the aggregate of the other slices. Slice boundaries affect only load balancing, never the result.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, avg, col, desc_nulls_first

from maitre.operators.joins import skew_join
from maitre.runtime.limits import MIN_SLICE_ROWS
from maitre.runtime.scratch import materialize
from maitre.runtime.sizes import estimate_size_bytes

# Maps an output column to ``F.sum``, ``F.min`` or ``F.max`` and the expression to aggregate.
Aggregates = Mapping[str, tuple[Callable[[str], Column], Column]]

_SLICE_COLUMN = "_slice"
_MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 100
# Approximate Parquet row size. Inputs estimated to fit in one slice skip the row count.
_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class SliceBoundaries:
    """Split positions and the hashes of the keys to split (``None`` for all keys)."""

    cuts: Sequence[float] = ()
    hot_keys: Sequence[int] | None = None

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Materialize expensive ``rows`` if a scan with these boundaries would read them twice."""
        return materialize(rows) if self.cuts else rows


def plan_even_slices(rows: DataFrame, position: str) -> SliceBoundaries:
    """Compute slice boundaries that apply to every key. Intended for low-cardinality keys."""
    (boundaries,) = _sample_quantiles(rows, [f"CAST({position} AS DOUBLE)"])
    return SliceBoundaries(sorted(set(boundaries)))


def hot_slices(rows: DataFrame, keys: Sequence[str], position: str) -> SliceBoundaries:
    """Compute slice boundaries for keys with more than one task's share of ``rows``.

    A hot key spans several quantiles of the key hashes, so it can be detected without a shuffle.
    """
    boundaries, hashes = _sample_quantiles(
        rows, [f"CAST({position} AS DOUBLE)", _key_hash_expr(keys)]
    )
    hot_keys = [key_hash for key_hash, count in Counter(hashes).items() if count > 1]
    return (
        SliceBoundaries(sorted(set(boundaries)), hot_keys)
        if hot_keys
        else SliceBoundaries()
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    before: Aggregates | None = None,
    after: Aggregates | None = None,
    slices: SliceBoundaries | None = None,
) -> DataFrame:
    """Add per-key running aggregates over the rows ``before`` or ``after`` each row.

    The current row is excluded, and an empty window frame yields null. Null keys form a group.
    ``position`` is a non-null numeric column; ties are ordered arbitrarily.
    ``rows`` is read up to three times. Computing ``slices`` on a cheaper DataFrame saves one read.
    """
    before, after = before or {}, after or {}
    slices = slices or hot_slices(rows, keys, position)
    aggregates = {**before, **after}
    agg_inputs = rows.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )
    if not slices.cuts:
        return _with_running_aggregates(agg_inputs, keys, position, before, after)

    sliced = _with_slice_id(agg_inputs, keys, position, slices)
    slice_totals = (
        sliced.filter(f"{_SLICE_COLUMN} IS NOT NULL")
        .groupBy(*keys, _SLICE_COLUMN)
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
    )
    # A carry-in row has a null position, so it sorts first in its slice in both directions.
    carry_in = _with_running_aggregates(
        slice_totals, keys, _SLICE_COLUMN, before, after
    )
    combined = sliced.unionByName(carry_in, allowMissingColumns=True)
    aggregated = _with_running_aggregates(
        combined, [*keys, _SLICE_COLUMN], position, before, after
    )
    return aggregated.filter(f"{position} IS NOT NULL").drop(_SLICE_COLUMN)


def add_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    into: str,
    counted: str = "true",
    slices: SliceBoundaries | None = None,
) -> DataFrame:
    """Add 1-based row numbers per key, ordered by ``position`` ascending.

    A row that fails the ``counted`` predicate gets the next number without advancing the counter.
    """
    increment = F.expr(f"IF({counted}, 1L, 0L)")
    numbered = scan(
        rows, keys, position, before={into: (F.sum, increment)}, slices=slices
    )
    return numbered.withColumn(into, F.expr(f"coalesce({into}, 0) + 1"))


def add_rank(rows: DataFrame, keys: Sequence[str], score: str, into: str) -> DataFrame:
    """Add a 1-based rank per key by ``score`` descending. Ties share a rank, as in SQL ``RANK``."""
    score_counts = rows.groupBy(*keys, score).count()
    slices = hot_slices(rows, keys, score)
    ranks = scan(
        score_counts, keys, score, after={into: (F.sum, col("count"))}, slices=slices
    )
    ranks = ranks.selectExpr(*keys, score, f"coalesce({into}, 0) + 1 AS {into}")
    return skew_join(rows, ranks, [*keys, score])


def compute_exact_median(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute the exact ``median`` of ``column`` per key, ignoring nulls.

    For an even count, the two middle values are averaged. The built-in ``median`` would hold all of
    a key's distinct values in one task's memory.
    """
    non_null = rows.filter(f"{column} IS NOT NULL")
    running_count = (F.sum, col("count"))
    value_counts = scan(
        non_null.groupBy(*keys, column).count(),
        keys,
        column,
        before={"below": running_count},
        after={"above": running_count},
        slices=hot_slices(non_null, keys, column),
    )
    middle_values = value_counts.filter(
        "abs(coalesce(below, 0) - coalesce(above, 0)) <= count"
    )
    return middle_values.groupBy(*keys).agg(avg(column).alias("median"))


def find_missing_ranges(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Find each key's gaps in the integer sequence from 1 to the maximum of ``column``.

    Returns the keys with ``gap_start`` and ``gap_end``, both inclusive.
    """
    used = rows.filter(f"{column} >= 1").select(*keys, column)
    slices = hot_slices(used, keys, column)
    running_max = {"previous": (F.max, col(column))}
    return (
        scan(used.distinct(), keys, column, before=running_max, slices=slices)
        .selectExpr(
            *keys, "coalesce(previous, 0) + 1 AS gap_start", f"{column} - 1 AS gap_end"
        )
        .filter("gap_start <= gap_end")
    )


def _sample_quantiles(rows: DataFrame, exprs: Sequence[str]) -> list[list]:
    """Estimate evenly spaced quantiles: two per shuffle partition, subject to a minimum slice size.

    As in range partitioning, they come from a sample whose size does not grow with the data.
    """
    spark = rows.sparkSession
    min_slice_rows = MIN_SLICE_ROWS.of(spark)
    row_count = (
        rows.count()
        if estimate_size_bytes(rows) >= min_slice_rows * _BYTES_PER_ROW
        else 0
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(2 * num_partitions, row_count // min_slice_rows, _MAX_SLICES)
    if num_slices < 2:
        return [[] for _ in exprs]
    fractions = ", ".join(f"{i / num_slices}D" for i in range(1, num_slices))
    sketches = [
        f"percentile_approx({expr}, array({fractions}), {10 * num_slices})"
        for expr in exprs
    ]
    sample = rows.sample(min(_SAMPLES_PER_SLICE * num_slices / row_count, 1.0), seed=0)
    return [quantiles or [] for quantiles in sample.selectExpr(*sketches).first()]


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"hash({', '.join(keys)})" if keys else "0"


def _with_slice_id(
    rows: DataFrame, keys: Sequence[str], position: str, slices: SliceBoundaries
) -> DataFrame:
    """Add each row's slice id, or null if its key is not split."""
    splits = [-math.inf, *slices.cuts, math.inf]
    sliced = Bucketizer(
        splits=splits, inputCol=position, outputCol=_SLICE_COLUMN
    ).transform(rows)
    is_hot_key = "true"
    if slices.hot_keys is not None:
        is_hot_key = (
            f"{_key_hash_expr(keys)} IN ({', '.join(map(str, slices.hot_keys))})"
        )
    return sliced.withColumn(
        _SLICE_COLUMN, F.expr(f"IF({is_hot_key}, CAST({_SLICE_COLUMN} AS INT), NULL)")
    )


def _with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    before: Aggregates,
    after: Aggregates,
) -> DataFrame:
    columns = {}
    for aggregates, sort_order in (
        (before, asc_nulls_first),
        (after, desc_nulls_first),
    ):
        if aggregates:
            window = Window.partitionBy(*keys).orderBy(sort_order(position))
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            for name, (agg_func, _) in aggregates.items():
                columns[name] = agg_func(name).over(preceding)
    return rows.withColumns(columns)
