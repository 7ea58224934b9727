"""Running totals that reject any amount that would take them past a limit.

A rejected amount changes every later total, so a running sum alone is not enough. Each pass
speculates that an amount is accepted if and only if it uses at most half of the remaining headroom,
then validates that with a distributed running sum. Rows before a key's first misprediction are
final, a bounded batch from that row on is folded sequentially, and the rest goes to the next pass.

Nearly all keys are resolved in the first pass. The remaining rows are ranked and materialized once,
and each later pass looks ahead only a small multiple of the previous pass's progress. Total rows
read therefore stay linear in the input, even when mixed-sign amounts keep hitting the limit and
each pass resolves only its sequential batch. For amounts of a single sign, a misprediction means
the headroom has halved, which can happen at most log2(limit) times.
"""

import logging
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    element_at,
    expr,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from maitre.functions.money import WIDE_MONEY_TYPE
from maitre.operators.changes import partition_by_range
from maitre.operators.joins import skew_join, union_all
from maitre.operators.scans import SliceBoundaries, scan
from maitre.runtime.limits import MAX_FOLD_ROWS
from maitre.runtime.scratch import materialize

log = logging.getLogger(__name__)

_CHUNK_ROWS = 256
_LOOKAHEAD = 3


def compute_bounded_totals(
    rows: DataFrame,
    key: str,
    position: str,
    limit: Decimal,
    slices: SliceBoundaries | None = None,
) -> DataFrame:
    """Add ``total``: the key's running balance, or null if its magnitude would exceed ``limit``.

    ``rows`` must have a non-null ``key``, a ``position`` that is unique per key, an ``amount`` and
    the key's ``opening`` balance. ``slices`` optionally partitions the first pass, as in ``scan``.
    """
    columns = [name for name in rows.columns if name != "opening"]
    rows = slices.prepare(rows) if slices else rows
    speculative = materialize(
        _compute_speculative_totals(rows, key, position, limit, slices)
    )
    speculative = speculative.withColumn("_place", col("_rank"))
    queue_columns = [*columns, "_place"]
    resolved_dfs = _resolve_speculative_totals(speculative, key, queue_columns, limit)
    # A key can be unfinished only if it needed a sequential fold and is longer than one batch.
    overflow = speculative.filter(
        f"_place >= {MAX_FOLD_ROWS.of(rows.sparkSession)}"
    ).select(*queue_columns)
    if (sequential_dfs := resolved_dfs[1:]) and not overflow.isEmpty():
        cursors = _advance_cursors(
            overflow.selectExpr(key, "_place AS _last"), sequential_dfs, key
        )
        pending = skew_join(overflow, cursors, key, "left_semi", "_place >= _next")
        resolved_dfs += _drain_queue(
            materialize(partition_by_range(pending, "_place")), cursors, key, limit
        )
    return union_all(df.select(*columns, "total") for df in resolved_dfs)


def _drain_queue(
    queue: DataFrame, cursors: DataFrame, key: str, limit: Decimal
) -> list[DataFrame]:
    """Resolve the pending rows in ``queue``, one ``_place`` range at a time."""
    resolved_dfs, start = [], 0
    while (next_start := cursors.agg(F.min("_next")).first()[0]) is not None:
        log.info(
            "A long series of amounts has reached its limit and needs another pass"
        )
        start, end = next_start, next_start + _LOOKAHEAD * (next_start - start)
        lookahead = queue.filter(f"_place >= {start} AND _place < {end}")
        lookahead = materialize(
            skew_join(lookahead, cursors, key, "inner", "_place >= _next")
        )
        speculative = materialize(
            _compute_speculative_totals(lookahead, key, "_place", limit, None)
        )
        pass_dfs = _resolve_speculative_totals(speculative, key, queue.columns, limit)
        cursors = _advance_cursors(cursors, pass_dfs, key)
        resolved_dfs += pass_dfs
    return resolved_dfs


def _resolve_speculative_totals(
    speculative: DataFrame, key: str, columns: list[str], limit: Decimal
) -> list[DataFrame]:
    """Return each key's valid prefix and a batch recomputed from its first misprediction, if any."""
    mispredicted = speculative.filter("_wrong")
    if mispredicted.isEmpty():
        return [speculative]
    first_mispredicted = materialize(
        mispredicted.groupBy(key).agg(
            F.min("_rank").alias("_from"), min_by("_balance", "_rank").alias("opening")
        )
    )
    in_batch = f"_rank >= _from AND _rank < _from + {MAX_FOLD_ROWS.of(speculative.sparkSession)}"
    batch_rows = skew_join(speculative, first_mispredicted, key, "inner", in_batch)
    valid_prefix = skew_join(
        speculative, first_mispredicted, key, "left_anti", "_rank >= _from"
    )
    return [
        valid_prefix,
        materialize(_compute_sequential_totals(batch_rows, key, columns, limit)),
    ]


def _advance_cursors(
    cursors: DataFrame, resolved_dfs: list[DataFrame], key: str
) -> DataFrame:
    """Return each unfinished key's ``_next`` and ``_last`` positions and ``opening`` balance."""
    progress_dfs = [
        df.selectExpr(
            key, "_place + 1 AS _next", "coalesce(total, _balance) AS opening"
        )
        for df in resolved_dfs
    ]
    agg_exprs = [
        "max(_next) AS _next",
        "max_by(opening, _next) AS opening",
        "max(_last) AS _last",
    ]
    advanced = (
        union_all([cursors, *progress_dfs]).groupBy(key).agg(*map(expr, agg_exprs))
    )
    return materialize(advanced.filter("_next <= _last"))


def _compute_speculative_totals(
    rows: DataFrame,
    key: str,
    position: str,
    limit: Decimal,
    slices: SliceBoundaries | None,
) -> DataFrame:
    """Add each row's speculative prior balance and total, and flag mispredictions."""
    likely_accepted = (
        f"abs(opening + amount) <= {limit} AND abs(opening + 2 * amount) <= {limit}"
    )
    prefix_aggs = {
        "_gain": (F.sum, expr("IF(_likely, amount, NULL)")),
        "_rank": (F.sum, lit(1)),
    }
    flagged = rows.withColumn("_likely", expr(likely_accepted))
    return (
        scan(flagged, [key], position, prefix_aggs, slices=slices)
        .withColumns(
            {
                "_rank": zeroifnull("_rank"),
                "_balance": expr("opening + coalesce(_gain, 0)"),
            }
        )
        .withColumns(
            {
                "total": expr("IF(_likely, _balance + amount, NULL)").cast(
                    WIDE_MONEY_TYPE
                ),
                "_wrong": expr(f"_likely != (abs(_balance + amount) <= {limit})"),
            }
        )
        .drop("opening", "_gain", "_likely")
    )


def _compute_sequential_totals(
    batch_rows: DataFrame, key: str, columns: list[str], limit: Decimal
) -> DataFrame:
    """Compute each row's exact ``_balance`` and ``total`` by applying a key's amounts in order.

    Accumulating balances in an array copies it at every step. To limit that cost, a first fold
    keeps only each chunk's opening balance, and a second computes the balances within each chunk.
    """

    def add_amount(balance: Column, row: Column) -> Column:
        total = (balance + row["amount"]).cast(WIDE_MONEY_TYPE)
        return when(F.abs(total) <= lit(limit), total).otherwise(balance)

    def add_chunk(balance: Column, chunk: Column) -> Column:
        return aggregate(chunk, balance, add_amount)

    starts = f"sequence(1, size(series), {_CHUNK_ROWS})"
    chunked = (
        batch_rows.groupBy(key, col("opening").cast(WIDE_MONEY_TYPE).alias("_balance"))
        .agg(sort_array(collect_list(struct("_rank", *columns))).alias("series"))
        .withColumn(
            "item", expr(f"transform({starts}, at -> slice(series, at, {_CHUNK_ROWS}))")
        )
    )
    total = expr(f"IF(abs(_balance + amount) <= {limit}, _balance + amount, NULL)")
    exploded = _explode_with_balance(
        _explode_with_balance(chunked, add_chunk), add_amount
    )
    return exploded.select("item.*", "_balance").withColumn(
        "total", total.cast(WIDE_MONEY_TYPE)
    )


def _explode_with_balance(
    rows: DataFrame, step: Callable[[Column, Column], Column]
) -> DataFrame:
    """Explode the ``item`` array, using ``step`` to compute each element's prior ``_balance``."""
    balances = aggregate(
        expr("slice(item, 1, size(item) - 1)"),
        array("_balance"),
        lambda acc, element: array_append(acc, step(element_at(acc, -1), element)),
    )
    return rows.select(inline(arrays_zip("item", balances.alias("_balance"))))
