"""Revenue reports. An order's value is always the sum of its lines, never its stored total."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    lag,
    percentile_approx,
    row_number,
    to_date,
    trunc,
    when,
)

from maitre.functions.money import WIDE_MONEY_TYPE, line_amount, money_sum
from maitre.functions.times import month_start
from maitre.operators.joins import skew_join
from maitre.operators.scans import add_rank
from maitre.runtime.scratch import materialize
from maitre.sources.warehouse import open_tables
from maitre.views import lines_with_orders, orders_with_totals

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2_000
# Amounts below this threshold retain cent precision as doubles.
_MAX_EXACT_DOUBLE = 10**13


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up orders, distinct clients, revenue and stored totals by day, month, year and overall.

    Orders with a null ``order_time`` are included only in the grand total.
    """
    tables = open_tables(spark, source_dir)
    day = to_date("order_time").alias("day")
    additive_metrics = ["order_count", "revenue", "stored_revenue"]
    daily_totals = (
        orders_with_totals(tables)
        .groupBy(day)
        .agg(count("*"), money_sum(col("value")), money_sum(col("total_price")))
        .toDF("day", *additive_metrics)
    )
    # Sums roll up from daily totals. Distinct client counts are non-additive, so they are computed
    # separately from a narrow two-column projection.
    daily_clients = tables["restaurant_order"].select(day, "client_id").distinct()
    client_counts = _aggregate_by_period(
        daily_clients, count_distinct("client_id").alias("client_count")
    )
    return (
        _aggregate_by_period(
            daily_totals, *(F.sum(name).alias(name) for name in additive_metrics)
        )
        .join(client_counts, ["grain", "period"])
        .select(
            "grain",
            "period",
            "order_count",
            "client_count",
            "revenue",
            "stored_revenue",
        )
    )


def best_selling_dishes(
    spark: SparkSession, source_dir: str, top: int = 10
) -> DataFrame:
    """Rank each month's ``top`` dishes by revenue, breaking ties by the lower id."""
    tables = open_tables(spark, source_dir)
    rank_window = Window.partitionBy("month").orderBy(desc("revenue"), "menu_id")
    return (
        lines_with_orders(tables)
        .filter("order_time IS NOT NULL")
        .groupBy(month_start("order_time").alias("month"), "menu_id")
        .agg(
            expr("coalesce(sum(quantity), 0) AS portions"),
            money_sum(line_amount()).alias("revenue"),
        )
        .join(tables["menu"].selectExpr("id AS menu_id", "name"), "menu_id")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
        .select("month", "position", "menu_id", "name", "portions", "revenue")
    )


def waiter_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each waiter's monthly revenue, revenue rank and month-over-month change."""
    tables = open_tables(spark, source_dir)
    waiter_window = Window.partitionBy("waiter_id").orderBy("month")
    is_consecutive_month = add_months(lag("month").over(waiter_window), 1) == col(
        "month"
    )
    change = when(
        is_consecutive_month, col("revenue") - lag("revenue").over(waiter_window)
    )
    monthly_sales = (
        orders_with_totals(tables)
        .filter("order_time IS NOT NULL")
        .groupBy("waiter_id", month_start("order_time").alias("month"))
        .agg(count("*").alias("order_count"), money_sum(col("value")).alias("revenue"))
        .join(tables["waiter"].selectExpr("id AS waiter_id"), "waiter_id", "left_semi")
        .withColumn("change", change.cast(WIDE_MONEY_TYPE))
    )
    return add_rank(
        materialize(monthly_sales), ["month"], "revenue", into="rank"
    ).selectExpr(
        "waiter_id",
        "month",
        "order_count",
        "revenue",
        "CAST(rank AS INT) AS revenue_rank",
        "change AS revenue_change",
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each month's median and upper quantiles. Each estimate is an actual order value."""
    order_values = (
        orders_with_totals(open_tables(spark, source_dir))
        .filter("order_time IS NOT NULL")
        .select(month_start("order_time").alias("month"), "value")
    )
    percentiles = percentile_approx(
        "value", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = materialize(
        order_values.groupBy("month").agg(
            count("*").alias("order_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
    may_lose_precision = " OR ".join(
        f"abs({name}) >= {_MAX_EXACT_DOUBLE}" for name in QUANTILES
    )
    if estimates.filter(may_lose_precision).isEmpty():
        return estimates
    # percentile_approx uses doubles internally, so look up the exact amounts that it rounded.
    exact_values = [
        expr(f"min(IF(double(value) = double({q}), value, NULL)) AS {q}")
        for q in QUANTILES
    ]
    return (
        skew_join(order_values, estimates, "month")
        .groupBy("month", "order_count")
        .agg(*exact_values)
    )


def _aggregate_by_period(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Roll up ``df`` on its ``day`` column, returning one row per ``grain`` and ``period``."""
    level = bit_count(grouping_id()).alias("level")
    grain = expr("array('day', 'month', 'year', 'all')[level]")
    period = "coalesce(string(day), date_format(month, 'yyyy-MM'), date_format(year, 'yyyy'))"
    return (
        df.withColumns({"year": trunc("day", "year"), "month": trunc("day", "month")})
        .rollup("year", "month", "day")
        .agg(level, *aggregates)
        .withColumns({"grain": grain, "period": expr(f"coalesce({period}, 'all')")})
        .filter("grain = 'all' OR year IS NOT NULL")
        .drop("year", "month", "day", "level")
    )
