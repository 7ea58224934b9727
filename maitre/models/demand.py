"""Forecasts weekly demand per dish.

A dish's recent mean tracks its own trend but is noisy. A top-down estimate, which applies its share
of annual demand to the whole menu's recent level, is stable but slow to react. The forecast blends
the two, using the weight that performs best in a backtest on the last weeks before the cutoff.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from maitre.dates import FORECAST_CUTOFF
from maitre.operators.changes import Tables
from maitre.runtime.scratch import materialize, scratch_scope
from maitre.sources.warehouse import Warehouse
from maitre.views import lines_with_orders

FORECASTS = "demand_forecasts"
QUALITY = "demand_quality"

HORIZON_WEEKS = 4
RECENT_WEEKS = 12
HISTORY_WEEKS = 52

# Windows as [start, end) week offsets from the cutoff. The trial windows backtest the
# forecast one horizon earlier.
_WEEK_WINDOWS = {
    "recent": (-RECENT_WEEKS, 0),
    "history": (-HISTORY_WEEKS, 0),
    "trial_recent": (-RECENT_WEEKS - HORIZON_WEEKS, -HORIZON_WEEKS),
    "trial_history": (-HISTORY_WEEKS - HORIZON_WEEKS, -HORIZON_WEEKS),
    "trial_actual": (-HORIZON_WEEKS, 0),
    **{f"actual_{week}": (week, week + 1) for week in range(HORIZON_WEEKS)},
}


def forecast_dish_demand(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Forecast each dish's weekly order line count for the four weeks starting at ``cutoff``.

    The forecast uses only earlier orders. Later ones feed ``demand_quality``, which compares its
    error with a recent-mean baseline. Both errors are squared and divided by one plus that mean.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    with scratch_scope(spark):
        warehouse.publish(forecast(warehouse, cutoff))
    return warehouse[FORECASTS]


def forecast(tables: Tables, cutoff: date) -> dict[str, DataFrame]:
    """Return the forecasts and their quality report, keyed by table name."""
    demand = materialize(_aggregate_demand_by_window(tables, cutoff))
    totals = demand.selectExpr(
        *(f"coalesce(sum({w}), 0) AS {w}" for w in _WEEK_WINDOWS)
    ).first()

    def build_estimates(prefix: str) -> dict[str, Column]:
        scale = (
            totals[f"{prefix}recent"]
            / max(totals[f"{prefix}history"], 1)
            / RECENT_WEEKS
        )
        return {
            "mean": col(f"{prefix}recent") / RECENT_WEEKS,
            "steady": col(f"{prefix}history") * scale,
        }

    blend_weight = _fit_blend_weight(demand.withColumns(build_estimates("trial_")))
    actuals = ", ".join(f"actual_{week}" for week in range(HORIZON_WEEKS))
    forecasts = demand.withColumns(build_estimates("")).selectExpr(
        "menu_id",
        "mean",
        f"(1 - {blend_weight}D) * mean + {blend_weight}D * steady AS forecast",
        f"posexplode(array({actuals})) AS (week, actual)",
    )
    week_start = f"date_add(DATE '{cutoff}', 7 * week) AS week_start"
    quality = forecasts.selectExpr(
        f"{blend_weight}D AS blend",
        "sum(pow(forecast - actual, 2) / (1 + mean)) AS error",
        "sum(pow(mean - actual, 2) / (1 + mean)) AS baseline_error",
    )
    return {
        FORECASTS: forecasts.selectExpr("menu_id", week_start, "forecast"),
        QUALITY: quality,
    }


def _aggregate_demand_by_window(tables: Tables, cutoff: date) -> DataFrame:
    """Count order lines per dish in each week window."""

    def in_window(start_week: int, end_week: int) -> Column:
        cutoff_ts = f"TIMESTAMP_NTZ '{cutoff}'"
        return expr(
            f"order_time >= {cutoff_ts} + INTERVAL {start_week} WEEKS"
            f" AND order_time < {cutoff_ts} + INTERVAL {end_week} WEEKS"
        )

    counts = (
        lines_with_orders(tables)
        .filter("quantity >= 1")
        .filter(in_window(-HISTORY_WEEKS - HORIZON_WEEKS, HORIZON_WEEKS))
        .groupBy("menu_id")
        .agg(
            *(
                count_if(in_window(*bounds)).alias(name)
                for name, bounds in _WEEK_WINDOWS.items()
            )
        )
    )
    return (
        tables["menu"]
        .selectExpr("id AS menu_id")
        .join(counts, "menu_id", "left")
        .fillna(0)
    )


def _fit_blend_weight(backtest: DataFrame) -> float:
    """Return the top-down (``steady``) weight in [0, 1] that minimizes the scaled squared error."""
    residual = f"trial_actual / {HORIZON_WEEKS} - mean"
    # Sum as decimals so the result does not depend on row order.
    numerator, denominator = backtest.selectExpr(
        f"sum(CAST((steady - mean) * ({residual}) / (1 + mean) AS DECIMAL(38, 9)))",
        "sum(CAST(pow(steady - mean, 2) / (1 + mean) AS DECIMAL(38, 9)))",
    ).first()
    return min(max(float(numerator / denominator), 0.0), 1.0) if denominator else 0.0
