"""Registry of all jobs.

Each job takes a session and a source directory and returns a DataFrame. Jobs that write data also
take an output directory, which may contain data published by earlier jobs.
"""

from maitre.access.jobs import (
    authorize_requests,
    effective_privileges,
    load_authorized_feed,
    procedure_privilege_gaps,
    replay_authorized_calls,
    table_privilege_usage,
)
from maitre.loads.conflicts import load_conflict_report
from maitre.loads.jobs import (
    dish_cascade_delete,
    load_catalog,
    load_clients,
    load_recipe_links,
    load_waiters,
    open_orders,
    order_reset,
    validate_load_feed,
)
from maitre.models.cancellations import predict_cancellations
from maitre.models.demand import forecast_dish_demand
from maitre.models.recommendations import recommend_dishes
from maitre.models.segments import segment_clients
from maitre.plans.archiving import archive_past_records
from maitre.plans.deployment import deploy_database
from maitre.plans.migration import migrate_schema, repair_key_clashes
from maitre.plans.reconciliation import reconcile_deployment
from maitre.plans.seeding import seed_load
from maitre.procedures.change_feed import replay_change_feed
from maitre.procedures.jobs import (
    ingredient_delete,
    menu_ingredient_insert,
    order_add_item_recalc,
    orders_after_calls,
    recipes_after_replay,
    replay_calls,
    reservation_cancel,
    reservation_insert_auto,
    reservation_item_insert,
    reservations_after_replay,
    restaurant_table_insert,
)
from maitre.quality.checks import (
    check_amount_range,
    check_delete_restrict,
    check_foreign_keys,
    check_link_keys,
    check_primary_keys,
    check_required_columns,
    check_reservation_rules,
    check_text_lengths,
    check_unique_keys,
)
from maitre.quality.duplicates import merge_duplicate_clients
from maitre.quality.near_misses import near_miss_keys
from maitre.quality.preorders import check_preorder_references
from maitre.quality.repairs import quarantine_orphans, rebuild_order_totals
from maitre.reports.calls import daily_call_outcomes, repeated_calls, retry_overcharges
from maitre.reports.clients import (
    approx_active_clients,
    client_activity,
    client_identity_groups,
)
from maitre.reports.dishes import (
    approx_dish_reach,
    dish_price_history,
    dish_substitutes,
    dishes_ordered_together,
    ingredient_consumption,
    ingredient_usage_count,
)
from maitre.reports.numbering import next_reservation_number, reservation_number_gaps
from maitre.reports.reservations import (
    cancellation_summary,
    preorder_ingredient_needs,
    preorder_kitchen_plan,
    reservation_show_ups,
)
from maitre.reports.sales import (
    approx_order_value_quantiles,
    best_selling_dishes,
    revenue_rollup,
    waiter_monthly_sales,
)
from maitre.reports.seating import (
    double_bookings,
    peak_booked_guests,
    reseat_displaced_reservations,
    resolve_table_conflicts,
    table_occupancy,
)
from maitre.sources.call_files import ingest_call_files
from maitre.sources.receipts import export_order_receipts
from maitre.streaming.clients import stream_load_clients
from maitre.streaming.order_totals import stream_order_totals
from maitre.streaming.preorder_warnings import stream_cancelled_preorders
from maitre.streaming.replay import stream_replay_calls
from maitre.streaming.sessions import stream_order_sessions
from maitre.streaming.traffic import stream_call_traffic

__all__ = [
    "approx_active_clients",
    "approx_dish_reach",
    "approx_order_value_quantiles",
    "archive_past_records",
    "authorize_requests",
    "best_selling_dishes",
    "cancellation_summary",
    "check_amount_range",
    "check_delete_restrict",
    "check_foreign_keys",
    "check_link_keys",
    "check_preorder_references",
    "check_primary_keys",
    "check_required_columns",
    "check_reservation_rules",
    "check_text_lengths",
    "check_unique_keys",
    "client_activity",
    "client_identity_groups",
    "daily_call_outcomes",
    "deploy_database",
    "dish_cascade_delete",
    "dish_price_history",
    "dish_substitutes",
    "dishes_ordered_together",
    "double_bookings",
    "effective_privileges",
    "export_order_receipts",
    "forecast_dish_demand",
    "ingest_call_files",
    "ingredient_consumption",
    "ingredient_delete",
    "ingredient_usage_count",
    "load_authorized_feed",
    "load_catalog",
    "load_clients",
    "load_conflict_report",
    "load_recipe_links",
    "load_waiters",
    "menu_ingredient_insert",
    "merge_duplicate_clients",
    "migrate_schema",
    "near_miss_keys",
    "next_reservation_number",
    "open_orders",
    "order_add_item_recalc",
    "order_reset",
    "orders_after_calls",
    "peak_booked_guests",
    "predict_cancellations",
    "preorder_ingredient_needs",
    "preorder_kitchen_plan",
    "procedure_privilege_gaps",
    "quarantine_orphans",
    "rebuild_order_totals",
    "recipes_after_replay",
    "recommend_dishes",
    "reconcile_deployment",
    "repair_key_clashes",
    "repeated_calls",
    "replay_authorized_calls",
    "replay_calls",
    "replay_change_feed",
    "reseat_displaced_reservations",
    "reservation_cancel",
    "reservation_insert_auto",
    "reservation_item_insert",
    "reservation_number_gaps",
    "reservation_show_ups",
    "reservations_after_replay",
    "resolve_table_conflicts",
    "restaurant_table_insert",
    "retry_overcharges",
    "revenue_rollup",
    "seed_load",
    "segment_clients",
    "stream_call_traffic",
    "stream_cancelled_preorders",
    "stream_load_clients",
    "stream_order_sessions",
    "stream_order_totals",
    "stream_replay_calls",
    "table_occupancy",
    "table_privilege_usage",
    "validate_load_feed",
    "waiter_monthly_sales",
]
