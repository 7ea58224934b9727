"""Delete ingredients and link ingredients to dishes.

An ingredient name resolves to its lowest remaining id, so each delete advances the name to its next
id. This stops at the first id used in a recipe or at the name's first link call, because links are
never removed. Each call's ingredient can therefore be resolved by counting the preceding deletes,
without processing the calls sequentially.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from maitre.operators.changes import Tables, WorkingCopy
from maitre.operators.inserts import with_key_owner
from maitre.operators.joins import (
    look_up,
    filter_to_requested_keys,
    skew_join,
    union_all,
)
from maitre.operators.scans import hot_slices, add_row_numbers, scan
from maitre.procedures.catalog import (
    filter_accepted,
    nullify_unless,
    build_outcome_column,
)
from maitre.runtime.scratch import materialize
from maitre.schemas import LINK_KEYS
from maitre.views import dishes_by_name

_LINK_KEY_COLUMNS = LINK_KEYS["menu_ingredient"]
_NAME_COLUMNS = ["ingredient_name"]


def resolve_names(
    tables: Tables, delete_calls: DataFrame, link_calls: DataFrame | None
) -> DataFrame:
    """Union delete and link calls, resolving names to ids as of each call's position in the log.

    ``is_delete`` distinguishes the two call types. ``in_use`` indicates whether a dish uses the
    ingredient at that point.
    """
    calls = delete_calls.selectExpr(
        "*", "true AS is_delete", "CAST(NULL AS BIGINT) AS menu_id"
    )
    # Plan slices on the unjoined calls to avoid recomputing the dish lookup.
    call_keys_df = delete_calls.select("cmd_seq", *_NAME_COLUMNS)
    if link_calls is not None:
        call_keys_df = call_keys_df.unionByName(
            link_calls.select(*call_keys_df.columns)
        )
        link_calls = look_up(link_calls, menu_name=dishes_by_name(tables))
        calls = union_all(
            [
                calls,
                link_calls.selectExpr(
                    *delete_calls.columns, "false is_delete", "menu_id"
                ),
            ]
        )
    slices = hot_slices(call_keys_df, _NAME_COLUMNS, "cmd_seq")
    can_delete = "is_delete AND denial IS NULL"
    numbered_df = add_row_numbers(
        slices.prepare(calls), _NAME_COLUMNS, "cmd_seq", "nth", can_delete, slices
    )
    can_link = "menu_id IS NOT NULL AND denial IS NULL"
    linked_rank_agg = {"linked_rank": (F.min, expr(f"IF({can_link}, nth, NULL)"))}

    ingredients_df = tables["ingredient"].selectExpr(
        "id AS ingredient_id", "name AS ingredient_name"
    )
    ranked_ingredients_df = add_row_numbers(
        filter_to_requested_keys(ingredients_df, calls, _NAME_COLUMNS),
        _NAME_COLUMNS,
        "ingredient_id",
        into="rank",
        slices=hot_slices(ingredients_df, _NAME_COLUMNS, "ingredient_id"),
    )
    used_ids_df = tables["menu_ingredient"].select("ingredient_id").distinct()
    used_ingredients_df = ranked_ingredients_df.join(used_ids_df, "ingredient_id")
    min_used_rank_df = used_ingredients_df.groupBy(*_NAME_COLUMNS).agg(
        F.min("rank").alias("used_rank")
    )
    call_ranks_df = skew_join(
        scan(numbered_df, _NAME_COLUMNS, "cmd_seq", linked_rank_agg, slices=slices),
        min_used_rank_df,
        _NAME_COLUMNS,
    )
    call_ranks_df = call_ranks_df.withColumn(
        "rank", least("nth", "linked_rank", "used_rank")
    )
    return materialize(
        skew_join(
            call_ranks_df, ranked_ingredients_df, [*_NAME_COLUMNS, "rank"]
        ).selectExpr(
            "cmd_seq",
            "denial",
            "is_delete",
            *_LINK_KEY_COLUMNS,
            "rank IN (linked_rank, used_rank) AS in_use",
        )
    )


def validate_deletes(resolved_calls: DataFrame) -> DataFrame:
    """Accept the deletes in ``resolved_calls`` that match an unused ingredient."""
    rules = {
        "INGREDIENT_NOT_FOUND": "ingredient_id IS NULL",
        "INGREDIENT_IN_USE": "in_use",
    }
    delete_calls = resolved_calls.filter("is_delete")
    return delete_calls.select(
        "cmd_seq", build_outcome_column(rules).alias("outcome"), "ingredient_id"
    )


def record_deletes(tables: WorkingCopy, verdicts: DataFrame) -> None:
    """Apply the accepted deletes to the ``ingredient`` table."""
    tables.delete(
        "ingredient", filter_accepted(verdicts).selectExpr("ingredient_id AS id")
    )


def validate_links(tables: Tables, link_calls: DataFrame) -> DataFrame:
    """Accept the first call for each new dish-ingredient pair. Ids must already be resolved."""
    matched_df = with_key_owner(
        link_calls,
        tables["menu_ingredient"],
        _LINK_KEY_COLUMNS,
        "cmd_seq",
        "denial IS NULL",
    )
    rules = {
        "DISH_NOT_FOUND": "menu_id IS NULL",
        "INGREDIENT_NOT_FOUND": "ingredient_id IS NULL",
        "LINK_EXISTS": "taken",
    }
    return materialize(
        matched_df.select(
            "cmd_seq", build_outcome_column(rules).alias("outcome"), *_LINK_KEY_COLUMNS
        ).withColumns(
            nullify_unless("outcome IN ('OK', 'LINK_EXISTS')", *_LINK_KEY_COLUMNS)
        )
    )


def record_links(tables: WorkingCopy, verdicts: DataFrame) -> None:
    """Insert the accepted dish-ingredient pairs into ``menu_ingredient``."""
    tables.insert(
        "menu_ingredient", filter_accepted(verdicts).select(*_LINK_KEY_COLUMNS)
    )
