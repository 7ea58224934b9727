"""Tests for model performance against baselines on held-out data, reported metrics and leakage."""

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

import numpy as np
import pytest

from maitre import jobs
from maitre.dates import (
    CANCELLATION_CUTOFF,
    FORECAST_CUTOFF,
    RECOMMENDATION_CUTOFF,
    RUN_TIME,
)
from maitre.models import cancellations, demand, recommendations, segments
from maitre.sources.warehouse import open_tables
from tests.support.tables import bag, read_tables, collect_rows, write_tables


@pytest.fixture(scope="module")
def stored(larger_sample_dir):
    return read_tables(larger_sample_dir)


def get_valid_order_lines(tables):
    """Yield (date, client ID, dish ID) for each line with a dated order and a positive quantity."""
    orders_by_id = {
        order["id"]: order
        for order in tables["restaurant_order"]
        if order["order_time"]
    }
    for line in tables["order_items"]:
        if (order := orders_by_id.get(line["order_id"])) and (
            line["quantity"] or 0
        ) >= 1:
            yield order["order_time"].date(), order["client_id"], line["menu_id"]


def drop_orders_from_cutoff(tables, cutoff):
    """Keep only orders dated before the cutoff and reverse the row order of every table."""
    cutoff_time = datetime.combine(cutoff, time())
    train_orders = [
        row
        for row in tables["restaurant_order"]
        if (row["order_time"] or cutoff_time) < cutoff_time
    ]
    return {
        name: rows[::-1]
        for name, rows in (tables | {"restaurant_order": train_orders}).items()
    }


def roc_area(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_cancellation_scores(spark, larger_sample_dir, stored, output_dir, tmp_path):
    dated_rows = [
        row
        for row in stored["reservation"]
        if row["created_at"] and row["planned_visit_at"]
    ]
    train_rows = [
        row for row in dated_rows if row["created_at"].date() < CANCELLATION_CUTOFF
    ]
    holdout_rows = [
        row for row in dated_rows if row["created_at"].date() >= CANCELLATION_CUTOFF
    ]
    score_by_id = dict(
        jobs.predict_cancellations(spark, larger_sample_dir, output_dir).collect()
    )
    assert score_by_id.keys() == {row["id"] for row in holdout_rows}
    assert all(0 <= score <= 1 for score in score_by_id.values())

    labelled_rows = [
        row for row in holdout_rows if row["status"] in ("active", "cancelled")
    ]
    labels = np.array([row["status"] == "cancelled" for row in labelled_rows])
    scores = np.array([score_by_id[row["id"]] for row in labelled_rows])
    lead_times = np.array(
        [
            (r["planned_visit_at"] - r["created_at"]).total_seconds()
            for r in labelled_rows
        ]
    )
    status_counts = Counter(row["status"] for row in train_rows)
    base_rate = status_counts["cancelled"] / (
        status_counts["cancelled"] + status_counts["active"]
    )
    assert roc_area(scores, labels) > roc_area(lead_times, labels)
    assert ((scores - labels) ** 2).mean() < ((base_rate - labels) ** 2).mean()

    metrics_df = open_tables(spark, output_dir)[cancellations.QUALITY]
    assert bag(metrics_df, "method", "roc_area", "squared_error") == bag(
        [
            ("model", roc_area(scores, labels), ((scores - labels) ** 2).mean()),
            ("lead_time", roc_area(lead_times, labels), None),
            ("past_share", 0.5, ((base_rate - labels) ** 2).mean()),
        ]
    )

    masked_rows = [
        row | {"status": "cancelled", "cancelled_at": None} for row in holdout_rows
    ] + train_rows[::-1]
    masked_dir = write_tables(tmp_path / "blinded", {"reservation": masked_rows})
    assert dict(jobs.predict_cancellations(spark, masked_dir).collect()) == score_by_id


def test_demand_forecast(spark, larger_sample_dir, stored, output_dir, tmp_path):
    weekly_line_counts = Counter(
        (dish, (day - FORECAST_CUTOFF).days // 7)
        for day, _, dish in get_valid_order_lines(stored)
    )
    forecasts = collect_rows(
        jobs.forecast_dish_demand(spark, larger_sample_dir, output_dir)
    )
    weeks = [FORECAST_CUTOFF + timedelta(weeks=week) for week in range(4)]
    expected_keys = [(dish["id"], week) for dish in stored["menu"] for week in weeks]
    assert bag(forecasts, "menu_id", "week_start") == bag(expected_keys)

    error = baseline_error = 0.0
    for row in forecasts:
        assert row["forecast"] >= 0
        mean = (
            sum(weekly_line_counts[row["menu_id"], week] for week in range(-12, 0)) / 12
        )
        actual = weekly_line_counts[row["menu_id"], weeks.index(row["week_start"])]
        error += (row["forecast"] - actual) ** 2 / (1 + mean)
        baseline_error += (mean - actual) ** 2 / (1 + mean)
    assert error <= 1.05 * baseline_error
    (metrics,) = collect_rows(open_tables(spark, output_dir)[demand.QUALITY])
    assert (metrics["error"], metrics["baseline_error"]) == pytest.approx(
        (error, baseline_error)
    )

    train_dir = write_tables(
        tmp_path / "blinded", drop_orders_from_cutoff(stored, FORECAST_CUTOFF)
    )
    assert bag(jobs.forecast_dish_demand(spark, train_dir)) == bag(forecasts)


def split_client_dishes_at_cutoff(tables):
    """Return the dishes each client ordered before the cutoff and those ordered on or after it."""
    menu_ids = {dish["id"] for dish in tables["menu"]}
    history = defaultdict(set)
    holdout = defaultdict(set)
    for day, client, dish in get_valid_order_lines(tables):
        if client is not None and dish in menu_ids:
            (history if day < RECOMMENDATION_CUTOFF else holdout)[client].add(dish)
    return history, holdout


def test_recommends_up_to_five_unseen_dishes_per_client(spark, source_dir):
    history, _ = split_client_dishes_at_cutoff(read_tables(source_dir))
    candidate_dishes = set().union(*history.values())
    recs_by_client = defaultdict(dict)
    for client, position, dish in jobs.recommend_dishes(spark, source_dir).collect():
        recs_by_client[client][position] = dish
    assert recs_by_client.keys() <= history.keys()
    for client, seen_dishes in history.items():
        expected_count = min(5, len(candidate_dishes - seen_dishes))
        assert sorted(recs_by_client[client]) == list(range(1, expected_count + 1))
        assert (
            len(set(recs_by_client[client].values()) & (candidate_dishes - seen_dishes))
            == expected_count
        )


def test_recommendations_outperform_popularity_baseline(
    spark, larger_sample_dir, stored, output_dir, tmp_path
):
    history, holdout = split_client_dishes_at_cutoff(stored)
    client_count_by_dish = Counter(
        dish for seen_dishes in history.values() for dish in seen_dishes
    )
    popular_dishes = sorted(
        client_count_by_dish, key=lambda dish: (-client_count_by_dish[dish], dish)
    )
    baseline_hits = sum(
        len(
            holdout[client].intersection(
                [dish for dish in popular_dishes if dish not in seen_dishes][:5]
            )
        )
        for client, seen_dishes in history.items()
    )
    recs = collect_rows(jobs.recommend_dishes(spark, larger_sample_dir, output_dir))
    hits = sum(row["menu_id"] in holdout[row["client_id"]] for row in recs)
    assert hits > 1.2 * baseline_hits
    metrics_df = open_tables(spark, output_dir)[recommendations.QUALITY]
    assert bag(metrics_df, "method", "hits") == bag(
        [("model", hits), ("popularity", baseline_hits)]
    )

    train_tables = drop_orders_from_cutoff(stored, RECOMMENDATION_CUTOFF)
    train_dir = write_tables(tmp_path / "blinded", train_tables)
    assert bag(jobs.recommend_dishes(spark, train_dir)) == bag(recs)


def test_fourth_most_ordered_dish_affects_recommendations(spark, tmp_path):
    dish_groups = [[10, 11, 12], [20, 21, 22], [30, 31, 32]]
    favourites = [10, 20, 30] * 2
    histories = [
        [*favourites, 11],
        [*favourites, 21],
        *[dishes * 3 for dishes in dish_groups] * 3,
    ]
    tables = {
        "menu": [(dish,) for dishes in dish_groups for dish in dishes],
        "restaurant_order": [
            (n, n, None, datetime(2024, 1, 1)) for n in range(len(histories))
        ],
        "order_items": [
            (n, dish, 1) for n, dishes in enumerate(histories) for dish in dishes
        ],
    }
    recs_df = jobs.recommend_dishes(spark, write_tables(tmp_path, tables), top=1)
    assert bag(recs_df.filter("client_id < 2")) == bag([(0, 1, 12), (1, 1, 22)])


def test_segments_are_compact(spark, larger_sample_dir, stored, output_dir):
    orders_by_client = defaultdict(list)
    total_by_order = Counter()
    for order in stored["restaurant_order"]:
        if (
            order["client_id"] is not None
            and (order["order_time"] or RUN_TIME) < RUN_TIME
        ):
            orders_by_client[order["client_id"]].append(order)
    for line in stored["order_items"]:
        total_by_order[line["order_id"]] += (line["quantity"] or 0) * (
            line["item_price"] or 0
        )
    expected = [
        (
            client,
            (
                RUN_TIME.date() - max(order["order_time"] for order in orders).date()
            ).days,
            len(orders),
            sum(total_by_order[order["id"]] for order in orders),
        )
        for client, orders in orders_by_client.items()
    ]
    clients = jobs.segment_clients(spark, larger_sample_dir, output_dir).collect()
    assert bag(row[:4] for row in clients) == bag(expected)

    features = np.log1p(
        np.array([row[1:4] for row in clients], dtype=float).clip(min=0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in clients])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert sorted(centroids[:, -1]) == list(centroids[:, -1])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= (features**2).sum() / 2

    profiles = (
        open_tables(spark, output_dir)[segments.PROFILES].orderBy("segment").collect()
    )
    assert [row.clients for row in profiles] == np.bincount(labels).tolist()
    assert np.array([row.centre for row in profiles]) == pytest.approx(centroids)


def test_identical_clients_share_one_segment(spark, tmp_path):
    orders = [(key, key, None, datetime(2025, 1, 1)) for key in range(7)]
    input_dir = write_tables(tmp_path, {"restaurant_order": orders, "order_items": []})
    assert len(bag(jobs.segment_clients(spark, input_dir), "segment")) == 1
