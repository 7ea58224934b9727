"""Runs load stages in dependency order: parent rows before the rows that reference them."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from maitre.dates import RUN_TIME
from maitre.loads import stages
from maitre.loads.feed import get_invalid_lines, quarantine, parse_feed_lines
from maitre.operators.changes import WorkingCopy
from maitre.operators.joins import union_all
from maitre.operators.scans import plan_even_slices, add_row_numbers
from maitre.runtime.concurrency import run_concurrently
from maitre.runtime.scratch import materialize

LOAD_OUTCOMES = "load_outcomes"

# Stages in the same phase modify different tables and run concurrently.
_LOAD_PHASES = (
    ("client", "waiter", "dining_table", "dish", "ingredient"),
    ("recipe_link", "open_order"),
    ("order_reset", "dish_delete"),
)

# Kinds that insert rows with new ids. These reject invalid lines; other kinds report NO_MATCH.
_INSERTING_KINDS = (*_LOAD_PHASES[0], "open_order")


def apply_feed(
    tables: WorkingCopy,
    feed: DataFrame,
    kinds: Collection[str],
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the feed lines of the given ``kinds`` and return one outcome per line.

    Each stage sees the writes of earlier phases, so a line may reference a row inserted by a later
    line. Rejected and ambiguous lines are quarantined. New orders are timestamped ``run_time``.

    The n-th line of a kind is allocated the maximum existing id plus n. As with a database
    sequence, a line that inserts nothing leaves a gap.
    """
    stage_by_kind = {
        kind: partial(stages.merge_by_key, kind=kind) for kind in stages.KEYED_KINDS
    } | {
        "waiter": stages.add_waiters,
        "recipe_link": stages.link_recipes,
        "open_order": partial(stages.open_new_orders, run_time=run_time),
        "order_reset": stages.reset_orders,
        "dish_delete": stages.delete_dishes,
    }
    lines = parse_feed_lines(feed.filter(col("kind").isin(*kinds))).drop(
        "role_name", "sent_at"
    )
    # Row numbering leaves the lines sorted by kind, so each stage skips most other kinds' data.
    slices = plan_even_slices(lines, "line_id")
    lines = materialize(
        add_row_numbers(lines, ["kind"], "line_id", "id_offset", slices=slices)
    )

    def run_stage(kind: str) -> DataFrame:
        return stage_by_kind[kind](tables, lines.filter(f"kind = '{kind}'"))

    outcomes = {}
    for phase in _LOAD_PHASES:
        phase_tasks = {
            kind: partial(run_stage, kind) for kind in phase if kind in kinds
        }
        outcomes |= run_concurrently(feed.sparkSession, phase_tasks)

    if inserting_kinds := [kind for kind in _INSERTING_KINDS if kind in kinds]:
        rejected = get_invalid_lines(feed, inserting_kinds)
        if "open_order" in outcomes:
            ambiguous = outcomes["open_order"].filter("outcome = 'AMBIGUOUS'")
            reasons = ambiguous.selectExpr("line_id", "outcome AS reason")
            raw_lines = feed.filter("kind = 'open_order'")
            rejected = rejected.unionByName(raw_lines.join(reasons, "line_id"))
        quarantine(tables, rejected)
    return union_all(outcomes.values())
