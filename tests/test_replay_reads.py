"""Tests that replay does not recompute intermediate results."""

from maitre.operators.changes import WorkingCopy
from maitre.procedures import recipes, replay
from maitre.procedures.outcomes import OUTCOME_LOG
from maitre.schemas import SCHEMAS
from maitre.sources.tables import create_empty_df
from maitre.sources.warehouse import open_tables
from tests.support.plans import get_physical_plan


def test_order_update_does_not_reaggregate_totals(spark, awkward_dir):
    tables = WorkingCopy(open_tables(spark, awkward_dir))
    replay.apply_calls(tables, tables["call_log"], replay.ORDER_PROCEDURES)
    (update,) = tables.changes["restaurant_order"].edits
    assert "Aggregate" not in get_physical_plan(update.keys)


def test_ingredient_skew_detection_requires_no_join(spark, awkward_dir, monkeypatch):
    plans = []
    original_hot_slices = recipes.hot_slices

    def capture_plan(df, *args):
        plans.append(get_physical_plan(df))
        return original_hot_slices(df, *args)

    monkeypatch.setattr(recipes, "hot_slices", capture_plan)
    tables = open_tables(spark, awkward_dir)
    replay.validate_calls(tables, tables["call_log"], replay.RECIPE_PROCEDURES)
    assert plans and not any("Join" in plan for plan in plans)


def test_empty_log_can_be_partitioned_by_procedure(spark, awkward_dir):
    tables = WorkingCopy(open_tables(spark, awkward_dir))
    replay.apply_calls(
        tables,
        replay.partition_by_procedure(create_empty_df(spark, SCHEMAS["call_log"])),
    )
    assert tables[OUTCOME_LOG].isEmpty()
