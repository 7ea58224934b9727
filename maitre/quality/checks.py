"""Read-only data quality checks for the database constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, isnull, lit

from maitre.functions.keys import is_well_formed, number_year
from maitre.functions.money import is_in_money_range, line_amount, money_sum
from maitre.functions.rules import all_violations
from maitre.functions.times import year_code
from maitre.operators import constraints
from maitre.operators.joins import deduplicate_by_key, skew_join, union_all
from maitre.procedures import catalog
from maitre.schemas import (
    BUSINESS_KEYS,
    FOREIGN_KEYS,
    MAX_KEY_LENGTHS,
    LINK_KEYS,
    PRIMARY_KEYS,
)
from maitre.sources.warehouse import open_tables


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows with a null or duplicate primary key (id or sequence number) in each table.

    All other jobs assume valid primary keys, so run this check first on new tables.
    """
    tables = open_tables(spark, source_dir)
    return union_all(
        constraints.find_primary_key_violations(tables[name], [key]).selectExpr(
            f"'{name}' AS table_name",
            f"'{key}' AS column_name",
            "coalesce(sum(row_count) FILTER (WHERE problem = 'NULL_KEY'), 0) AS null_rows",
            "coalesce(sum(row_count) FILTER (WHERE problem = 'REPEATED'), 0) AS repeated_rows",
        )
        for name, key in PRIMARY_KEYS.items()
    )


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find rows with a null business key, which callers cannot look up. Blank strings are valid."""
    tables = open_tables(spark, source_dir)
    return union_all(
        constraints.find_null_values(tables[name], key).selectExpr(
            f"'{name}' AS table_name", f"'{key}' AS column_name", "id AS row_id"
        )
        for name, key in BUSINESS_KEYS.items()
    )


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate business keys within each table, which make lookups ambiguous."""
    tables = open_tables(spark, source_dir)
    keys_df = union_all(
        tables[name].selectExpr(f"'{name}' AS table_name", f"{key} AS key_value", "id")
        for name, key in BUSINESS_KEYS.items()
    )
    id_range_aggs = (F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    return constraints.find_duplicate_keys(
        keys_df, ["table_name", "key_value"], *id_range_aggs
    )


def check_link_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find composite keys in the link tables that contain a null or are duplicated."""
    tables = open_tables(spark, source_dir)
    keys_df = union_all(
        tables[name]
        .select(lit(name), *key_columns)
        .toDF("table_name", "left_id", "right_id")
        for name, key_columns in LINK_KEYS.items()
    )
    return constraints.find_primary_key_violations(keys_df, keys_df.columns)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find foreign key values with no matching parent row. Nulls are ignored."""
    tables = open_tables(spark, source_dir)
    return union_all(
        constraints.find_foreign_key_violations(tables[child], column, tables[parent])
        .select(lit(child), lit(column), "id", "row_count")
        .toDF("table_name", "column_name", "missing_id", "row_count")
        for child, column, parent in FOREIGN_KEYS
    )


def check_delete_restrict(spark: SparkSession, source_dir: str) -> DataFrame:
    """List delete requests for ingredients referenced by recipes or dishes referenced by orders."""
    tables = open_tables(spark, source_dir)

    def find_blocked_requests(
        requests_df: DataFrame, name_column: str, parent: str, child: str
    ) -> DataFrame:
        request_counts_df = requests_df.groupBy(col(name_column).alias("name")).agg(
            count("*").alias("requests")
        )
        matched_df = request_counts_df.join(
            deduplicate_by_key(tables[parent], "name", id="id"), "name"
        )
        return constraints.find_blocked_deletes(
            matched_df, tables[child], f"{parent}_id"
        ).selectExpr(
            f"'{parent}' AS table_name",
            "id AS row_id",
            "name",
            "requests",
            "row_count AS blocking_rows",
        )

    ingredient_deletes_df = tables["call_log"].filter(
        f"op = '{catalog.DELETE_INGREDIENT}'"
    )
    dish_deletes_df = tables["load_feed"].filter("kind = 'dish_delete'")
    blocked_ingredients_df = find_blocked_requests(
        ingredient_deletes_df, "ingredient_name", "ingredient", "menu_ingredient"
    )
    return blocked_ingredients_df.unionByName(
        find_blocked_requests(dish_deletes_df, "menu_name", "menu", "order_items")
    )


def check_text_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find business keys that exceed their declared maximum length, ignoring trailing spaces."""
    tables = open_tables(spark, source_dir)
    return union_all(
        constraints.find_length_violations(
            tables[name], BUSINESS_KEYS[name], max_length
        ).selectExpr(
            f"'{name}' AS table_name",
            "id AS row_id",
            f"'{BUSINESS_KEYS[name]}' AS column_name",
            "text_length",
            f"{max_length} AS max_length",
        )
        for name, max_length in MAX_KEY_LENGTHS.items()
    )


def check_amount_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders with a line amount or exact total that overflows the money type."""
    lines_df = open_tables(spark, source_dir)["order_items"]
    return (
        lines_df.select("order_id", line_amount().alias("amount"))
        .filter("order_id IS NOT NULL AND amount IS NOT NULL")
        .groupBy("order_id")
        .agg(
            money_sum(col("amount")).alias("exact_total"),
            is_in_money_range(money_sum(col("amount"))).alias("total_fits"),
            count_if(~is_in_money_range("amount")).alias("oversized_lines"),
        )
        .filter("NOT total_fits OR oversized_lines > 0")
    )


def check_reservation_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """List all booking, cancellation and numbering rule violations for each stored reservation.

    Capacity is the total seat count of a reservation's distinct tables, or null if any count is null.
    """
    tables = open_tables(spark, source_dir)
    seats_df = tables["restaurant_table"].selectExpr("id AS table_id", "seats_count")
    capacities_df = (
        skew_join(
            tables["reservation_tables"].distinct(), seats_df, "table_id", "inner"
        )
        .groupBy(col("reservation_id").alias("id"))
        .agg(
            expr("count(*) AS table_count"),
            expr(
                "IF(count(seats_count) = count(*), sum(seats_count), NULL) AS capacity"
            ),
        )
    )
    well_formed = is_well_formed("reservation_number")
    rules = {
        "NO_TABLE": "table_count IS NULL",
        "GUESTS_BELOW_ONE": catalog.GUESTS_BELOW_ONE,
        "OVER_CAPACITY": catalog.OVER_CAPACITY,
        "VISIT_BEFORE_CREATION": catalog.VISIT_BEFORE_CREATION,
        "CANCEL_TOO_LATE": f"status = 'cancelled' AND {catalog.CANCEL_TOO_LATE}",
        "BAD_STATUS": "status IS NULL OR status NOT IN ('active', 'cancelled')",
        "BAD_NUMBER": isnull("reservation_number") | ~well_formed,
        "WRONG_YEAR": well_formed
        & (number_year("reservation_number") != year_code("created_at")),
    }
    return (
        tables["reservation"]
        .join(capacities_df, "id", "left")
        .select("id", explode(all_violations(rules)))
        .toDF("reservation_id", "rule_name")
    )
