"""Tests that batch replay matches executing the calls sequentially."""

from collections import Counter, defaultdict

from maitre import jobs
from maitre.procedures.outcomes import OUTCOME_LOG, REJECTION_MESSAGES
from maitre.schemas import STORED_TABLES
from maitre.sources.warehouse import open_tables
from tests.support.sequential import SequentialDatabase
from tests.support.tables import assert_same_tables, bag, read_tables, write_tables


def run_reference_replay(input_dir: str, enforce_grants: bool = False):
    reference_db = SequentialDatabase(read_tables(input_dir))
    return reference_db, reference_db.replay(enforce_grants)


def test_edge_case_log_covers_all_call_rejections(awkward_dir):
    seen_outcomes = {
        row["outcome"]
        for enforce_grants in (False, True)
        for row in run_reference_replay(awkward_dir, enforce_grants)[1]
    }
    assert set(REJECTION_MESSAGES) - seen_outcomes == {
        "SELECT_DENIED",
        "UPDATE_DENIED",
        "DELETE_DENIED",
    }


def test_outcomes_and_tables_match_reference(spark, source_dir, output_dir):
    reference_db, log = run_reference_replay(source_dir)
    outcomes_df = jobs.replay_calls(spark, source_dir, output_dir)
    assert bag(outcomes_df) == bag(log, *outcomes_df.columns)
    assert_same_tables(
        open_tables(spark, output_dir), reference_db.tables, STORED_TABLES
    )


def test_denied_calls_do_not_modify_tables(spark, source_dir, output_dir):
    reference_db, log = run_reference_replay(source_dir, enforce_grants=True)
    outcomes_df = jobs.replay_authorized_calls(spark, source_dir, output_dir)
    assert bag(outcomes_df) == bag(log, *outcomes_df.columns)
    assert_same_tables(
        open_tables(spark, output_dir), reference_db.tables, STORED_TABLES
    )


def test_calls_already_applied_are_skipped(spark, awkward_dir, output_dir):
    reference_db, log = run_reference_replay(awkward_dir)
    jobs.order_add_item_recalc(spark, awkward_dir, output_dir)
    outcomes_df = jobs.replay_calls(spark, awkward_dir, output_dir)
    assert bag(outcomes_df) == bag(log, *outcomes_df.columns)
    output_tables = open_tables(spark, output_dir)
    assert_same_tables(
        output_tables, reference_db.tables, ["order_items", "restaurant_order"]
    )
    assert output_tables[OUTCOME_LOG].filter("message = ''").isEmpty()


def test_change_feed_matches_reference(spark, awkward_dir):
    reference_db, _ = run_reference_replay(awkward_dir)
    assert bag(jobs.replay_change_feed(spark, awkward_dir)) == bag(reference_db.changes)


def test_reservations_after_replay_match_reference(spark, awkward_dir):
    tables = run_reference_replay(awkward_dir)[0].tables
    link_counts = Counter(row["reservation_id"] for row in tables["reservation_tables"])
    preorder_counts = Counter(
        row["reservation_id"] for row in tables["reservation_items"]
    )
    expected = [
        {
            **row,
            "table_links": link_counts[row["id"]],
            "preorders": preorder_counts[row["id"]],
        }
        for row in tables["reservation"]
    ]
    actual_df = jobs.reservations_after_replay(spark, awkward_dir)
    assert bag(actual_df) == bag(expected, *actual_df.columns)


def test_recipes_after_replay_match_reference(spark, source_dir):
    tables = run_reference_replay(source_dir)[0].tables
    counts_before = Counter(
        row["ingredient_id"] for row in read_tables(source_dir)["menu_ingredient"]
    )
    counts_after = Counter(row["ingredient_id"] for row in tables["menu_ingredient"])
    expected = [
        (
            row["id"],
            row["name"],
            counts_after[row["id"]],
            counts_after[row["id"]] - counts_before[row["id"]],
        )
        for row in tables["ingredient"]
    ]
    assert bag(jobs.recipes_after_replay(spark, source_dir)) == bag(expected)


def test_duplicate_ingredient_name_resolves_to_next_id_after_delete(
    spark, tmp_path, output_dir
):
    delete_call = {"op": "ingredient_delete", "ingredient_name": "salt"}
    link_call = {
        "op": "menu_ingredient_insert",
        "ingredient_name": "salt",
        "menu_name": "soup",
    }
    calls = [
        delete_call,
        link_call | {"menu_name": "stew"},
        delete_call,
        link_call,
        delete_call,
        link_call,
    ]
    tables = {
        "menu": [(1, "soup")],
        "ingredient": [(ingredient_id, "salt") for ingredient_id in (1, 2, 3, 4)],
        "menu_ingredient": [],
        "call_log": [call | {"cmd_seq": seq} for seq, call in enumerate(calls)],
    }
    remaining_df = jobs.recipes_after_replay(
        spark, write_tables(tmp_path / "source", tables), output_dir
    )
    assert bag(remaining_df) == bag([(3, "salt", 1, 1), (4, "salt", 0, 0)])
    expected_outcomes = [
        "OK",
        "DISH_NOT_FOUND",
        "OK",
        "OK",
        "INGREDIENT_IN_USE",
        "LINK_EXISTS",
    ]
    log_df = open_tables(spark, output_dir)[OUTCOME_LOG]
    assert bag(log_df, "cmd_seq", "outcome") == bag(enumerate(expected_outcomes))


def test_detects_orphaned_preorders(spark, source_dir):
    reference_db, _ = run_reference_replay(source_dir)
    tables = reference_db.tables
    deleted_dish_names = {
        line["menu_name"]
        for line in tables["load_feed"]
        if line["kind"] == "dish_delete"
    }
    deleted_dish_ids = {
        dish["id"]
        for name in deleted_dish_names
        if (dish := reference_db.find("menu", name))
    }
    valid_client_ids = {None, *(client["id"] for client in tables["restaurant_client"])}
    orphan_ids = {
        row["id"]
        for row in tables["reservation"]
        if row["client_id"] not in valid_client_ids
    }
    quantities_by_key = defaultdict(list)
    for item in tables["reservation_items"]:
        quantities_by_key[item["reservation_id"], item["menu_id"]].append(
            item["quantity"] or 0
        )
    expected = [
        (
            reservation_id,
            dish_id,
            reservation_id in orphan_ids,
            dish_id in deleted_dish_ids,
            len(quantities),
            sum(quantities),
        )
        for (reservation_id, dish_id), quantities in quantities_by_key.items()
        if reservation_id in orphan_ids or dish_id in deleted_dish_ids
    ]
    assert expected and bag(jobs.check_preorder_references(spark, source_dir)) == bag(
        expected
    )


def test_daily_outcomes_match_reference(spark, awkward_dir):
    _, log = run_reference_replay(awkward_dir)
    group_keys = [
        (row["sent_at"] and row["sent_at"].date(), row["op"], row["outcome"])
        for row in log
    ]
    daily_op_counts = Counter(key[:2] for key in group_keys)
    expected = [
        (*key, count, count / daily_op_counts[key[:2]])
        for key, count in Counter(group_keys).items()
    ]
    assert bag(jobs.daily_call_outcomes(spark, awkward_dir)) == bag(expected)


def test_kitchen_plan_matches_reference(spark, awkward_dir):
    tables = run_reference_replay(awkward_dir)[0].tables
    reservations_by_id = {row["id"]: row for row in tables["reservation"]}
    groups = defaultdict(lambda: {True: [], False: []})
    for item in tables["reservation_items"]:
        reservation = reservations_by_id[item["reservation_id"]]
        if visit_at := reservation["planned_visit_at"]:
            groups[visit_at.date(), item["menu_id"]][
                reservation["status"] == "active"
            ].append(item)
    expected = [
        (
            *key,
            sum(item["quantity"] or 0 for item in items_by_active_flag[True]),
            sum(item["quantity"] or 0 for item in items_by_active_flag[False]),
            len({item["reservation_id"] for item in items_by_active_flag[True]}),
            min(
                {item["serve_time"] for item in items_by_active_flag[True]} - {None},
                default=None,
            ),
        )
        for key, items_by_active_flag in groups.items()
    ]
    assert any(row[2] for row in expected) and any(row[3] for row in expected)
    assert bag(jobs.preorder_kitchen_plan(spark, awkward_dir)) == bag(expected)


def test_ingredient_needs_match_reference(spark, awkward_dir):
    tables = run_reference_replay(awkward_dir)[0].tables
    active_reservations = [
        row for row in tables["reservation"] if row["status"] == "active"
    ]
    visit_times = {row["id"]: row["planned_visit_at"] for row in active_reservations}
    recipe_links = set(bag(tables["menu_ingredient"]))
    demand = defaultdict(Counter)
    for item in tables["reservation_items"]:
        if item["quantity"] and (visit_at := visit_times.get(item["reservation_id"])):
            for dish_id, ingredient_id in recipe_links:
                if dish_id == item["menu_id"]:
                    demand[visit_at.date(), ingredient_id][dish_id] += item["quantity"]
    expected = [
        (*key, dish_quantities.total(), len(dish_quantities))
        for key, dish_quantities in demand.items()
    ]
    assert expected and bag(jobs.preorder_ingredient_needs(spark, awkward_dir)) == bag(
        expected
    )


def test_reports_overcharges_from_accepted_retries(spark, source_dir):
    reference_db, log = run_reference_replay(source_dir)
    accepted_seqs = {
        row["cmd_seq"] for row in log if row.get("total_price") is not None
    }
    retry_seqs = accepted_seqs & {
        row.cmd_seq for row in jobs.repeated_calls(spark, source_dir).collect()
    }
    amounts_by_order = defaultdict(list)
    for call in (
        call
        for call in reference_db.tables["call_log"]
        if call["cmd_seq"] in retry_seqs
    ):
        order = reference_db.find("restaurant_order", call["order_number"])
        price = reference_db.find("menu", call["menu_name"])["price"]
        amounts_by_order[order["id"]].append((call["quantity"] or 0) * (price or 0))
    expected = [
        (order_id, len(amounts), sum(amounts))
        for order_id, amounts in amounts_by_order.items()
    ]
    assert bag(jobs.retry_overcharges(spark, source_dir)) == bag(expected)
