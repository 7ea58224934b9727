"""Replay a log of calls to all seven procedures, with the same result as serial execution.

Dependencies exist only within three groups. Reservations: tables are added before they are booked,
and bookings precede their cancellations and pre-orders. Recipes: deletes and links can conflict on
an ingredient. Orders: order lines depend on no other procedure. A log of any length can therefore
be processed with a fixed number of joins.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from maitre.operators.changes import Tables, WorkingCopy, add_column_if_absent
from maitre.operators.joins import filter_to_batch_range
from maitre.procedures import dining_tables, orders, recipes, reservations
from maitre.procedures.catalog import (
    ADD_ORDER_LINE,
    ADD_TABLE,
    BOOK_RESERVATION,
    CANCEL_RESERVATION,
    DELETE_INGREDIENT,
    LINK_INGREDIENT,
    ADD_PREORDER,
    PROCEDURES,
)
from maitre.procedures.outcomes import OUTCOME_LOG, build_outcome_log
from maitre.runtime.concurrency import run_concurrently
from maitre.runtime.scratch import materialize, materialize_partitioned
from maitre.views import with_recipe_ids

# Calls or validation results, keyed by procedure name.
FramesByProcedure = dict[str, DataFrame]

RESERVATION_PROCEDURES = (ADD_TABLE, BOOK_RESERVATION, CANCEL_RESERVATION, ADD_PREORDER)
RECIPE_PROCEDURES = (DELETE_INGREDIENT, LINK_INGREDIENT)
ORDER_PROCEDURES = (ADD_ORDER_LINE,)

_PARTITION_COLUMN = "_procedure"

_WRITERS = {
    ADD_TABLE: dining_tables.record_new_tables,
    BOOK_RESERVATION: reservations.record_bookings,
    CANCEL_RESERVATION: reservations.record_cancellations,
    ADD_PREORDER: reservations.record_preorders,
    DELETE_INGREDIENT: recipes.record_deletes,
    LINK_INGREDIENT: recipes.record_links,
    ADD_ORDER_LINE: orders.record_order_lines,
}


def partition_by_procedure(
    calls: DataFrame, spark: SparkSession | None = None
) -> DataFrame:
    """Materialize ``calls`` partitioned by procedure to enable partition pruning during replay.

    Calls to unknown procedures share one partition. Roles and send times are dropped because no
    procedure reads them. The calls are read back through ``spark`` if provided.
    """
    procedure = when(col("op").isin(*PROCEDURES), col("op"))
    keyed_df = calls.drop("role_name", "sent_at").withColumn(
        _PARTITION_COLUMN, procedure
    )
    return materialize_partitioned(keyed_df, _PARTITION_COLUMN, spark)


def apply_calls(
    tables: WorkingCopy, calls: DataFrame, only: Collection[str] | None = None
) -> None:
    """Apply ``calls``, optionally limited to the procedures in ``only``, and log their outcomes.

    Calls already in the outcome log are skipped, so applying a batch is idempotent.

    Two optional columns enforce privileges. A call with a ``barrier`` never starts; a call with a
    ``denial`` is validated but fails at its first write. In either case, the column's value becomes
    the outcome.
    """
    if only is not None:
        calls = calls.filter(col("op").isin(*only))
    if OUTCOME_LOG in tables:
        calls = _filter_unapplied_calls(calls, tables[OUTCOME_LOG])

    def write_results(op: str, results_df: DataFrame) -> None:
        _WRITERS[op](tables, results_df)

    results = validate_calls(
        tables, calls, PROCEDURES if only is None else only, write_results
    )
    tables.insert(OUTCOME_LOG, build_outcome_log(results, _get_skipped_calls(calls)))


def validate_calls(
    tables: Tables,
    calls: DataFrame,
    procedures: Collection[str] = tuple(PROCEDURES),
    on_results: Callable[[str, DataFrame], None] | None = None,
) -> FramesByProcedure:
    """Return validation results for the calls to ``procedures`` without modifying any table.

    The three procedure groups are validated concurrently. As each group completes, its results are
    passed to ``on_results``, one procedure at a time.
    """
    runnable_calls = _with_privileges(calls).filter("barrier IS NULL")

    def get_procedure_calls(op: str) -> DataFrame:
        procedure_calls = runnable_calls.filter(_get_procedure_column(calls) == op)
        return procedure_calls.select("cmd_seq", "denial", *PROCEDURES[op].arguments)

    def validate_group(
        group: Collection[str], validator: Callable[..., FramesByProcedure]
    ) -> FramesByProcedure:
        results = validator(
            tables, {op: get_procedure_calls(op) for op in group if op in procedures}
        )
        if on_results:
            for op, df in results.items():
                on_results(op, df)
        return results

    results_by_group = run_concurrently(
        calls.sparkSession,
        {
            "reservations": partial(
                validate_group, RESERVATION_PROCEDURES, _validate_reservation_calls
            ),
            "recipes": partial(
                validate_group, RECIPE_PROCEDURES, _validate_recipe_calls
            ),
            "orders": partial(validate_group, ORDER_PROCEDURES, _validate_order_calls),
        },
    )
    return {
        op: df for results in results_by_group.values() for op, df in results.items()
    }


def _get_procedure_column(calls: DataFrame) -> Column:
    """Return the column for filtering by procedure: the partition column if present, else ``op``."""
    return col(_PARTITION_COLUMN if _PARTITION_COLUMN in calls.columns else "op")


def _get_skipped_calls(calls: DataFrame) -> DataFrame:
    """Return outcomes for calls that have an unknown procedure or lack the privileges to start."""
    is_known = _get_procedure_column(calls).isin(*PROCEDURES)
    outcome = when(is_known, col("barrier")).otherwise("UNKNOWN_OP").alias("outcome")
    return (
        _with_privileges(calls)
        .select("cmd_seq", "op", outcome)
        .filter("outcome IS NOT NULL")
    )


def _with_privileges(calls: DataFrame) -> DataFrame:
    for column in ("barrier", "denial"):
        calls = add_column_if_absent(calls, column, "string")
    return calls


def _filter_unapplied_calls(calls: DataFrame, outcome_log_df: DataFrame) -> DataFrame:
    applied_df = filter_to_batch_range(outcome_log_df, calls, "cmd_seq")
    if applied_df.isEmpty():
        return calls
    return materialize(calls.join(applied_df.select("cmd_seq"), "cmd_seq", "left_anti"))


def _validate_reservation_calls(
    tables: Tables, batch: FramesByProcedure
) -> FramesByProcedure:
    """Return validation results in write order, since a cancellation may update a new booking."""
    results = {}
    if ADD_TABLE in batch:
        results[ADD_TABLE] = dining_tables.judge_new_tables(tables, batch[ADD_TABLE])
    if BOOK_RESERVATION in batch:
        results[BOOK_RESERVATION] = reservations.validate_bookings(
            tables, batch[BOOK_RESERVATION], results.get(ADD_TABLE)
        )
    validators = {
        CANCEL_RESERVATION: reservations.judge_cancellations,
        ADD_PREORDER: reservations.judge_preorders,
    }
    dependent_tasks = {
        op: partial(validator, tables, batch[op], results.get(BOOK_RESERVATION))
        for op, validator in validators.items()
        if op in batch
    }
    if dependent_tasks:
        results |= run_concurrently(tables["reservation"].sparkSession, dependent_tasks)
    return results


def _validate_recipe_calls(
    tables: Tables, batch: FramesByProcedure
) -> FramesByProcedure:
    delete_calls = batch.get(DELETE_INGREDIENT)
    link_calls = batch.get(LINK_INGREDIENT)
    results = {}
    if delete_calls is not None:
        resolved_calls = recipes.resolve_names(tables, delete_calls, link_calls)
        results[DELETE_INGREDIENT] = recipes.validate_deletes(resolved_calls)
    if link_calls is not None:
        if delete_calls is None:
            link_calls = with_recipe_ids(tables, link_calls)
        else:
            link_calls = resolved_calls.filter("NOT is_delete")
        results[LINK_INGREDIENT] = recipes.validate_links(tables, link_calls)
    return results


def _validate_order_calls(
    tables: Tables, batch: FramesByProcedure
) -> FramesByProcedure:
    if ADD_ORDER_LINE not in batch:
        return {}
    return {ADD_ORDER_LINE: orders.validate_order_lines(tables, batch[ADD_ORDER_LINE])}
