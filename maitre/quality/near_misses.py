"""Detect keys in calls that differ from a stored key only by case or whitespace."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, lower, min_by, regexp_replace

from maitre.operators.joins import skew_join, union_all
from maitre.procedures.catalog import PROCEDURES, get_argument_columns
from maitre.schemas import BUSINESS_KEYS
from maitre.sources.warehouse import open_tables

# Maps each call argument to the table whose business key it references.
_TABLE_BY_KEY_COLUMN = {
    "client_code": "restaurant_client",
    "table_number": "restaurant_table",
    "menu_name": "menu",
    "ingredient_name": "ingredient",
    "order_number": "restaurant_order",
    "reservation_number": "reservation",
}
_KEY_COLUMNS = ["table_name", "key"]


def near_miss_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find keys in calls that match a stored key only when case and whitespace are ignored.

    Procedures match keys exactly, so these calls are rejected or insert a near-duplicate.
    ``candidates`` counts the stored keys that match after normalization, and the one with the
    lowest id is suggested.
    """
    tables = open_tables(spark, source_dir)
    argument_columns = get_argument_columns(PROCEDURES)
    requested_keys_df = (
        tables["call_log"]
        .select(
            *(
                argument_columns[name].alias(table)
                for name, table in _TABLE_BY_KEY_COLUMN.items()
            )
        )
        .unpivot([], None, *_KEY_COLUMNS)
        .filter("key IS NOT NULL")
        .groupBy(*_KEY_COLUMNS)
        .agg(count("*").alias("calls"))
    )
    existing_keys_df = (
        union_all(
            tables[name]
            .select(lit(name), BUSINESS_KEYS[name], "id")
            .toDF(*_KEY_COLUMNS, "id")
            for name in _TABLE_BY_KEY_COLUMN.values()
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(F.min("id").alias("id"))
    )
    candidates_df = existing_keys_df.groupBy(
        "table_name", _normalize_key("key").alias("loose_key")
    ).agg(
        count("*").alias("candidates"),
        min_by("key", "id").alias("suggested_key"),
        F.min("id").alias("row_id"),
    )
    unmatched_df = requested_keys_df.join(existing_keys_df, _KEY_COLUMNS, "left_anti")
    unmatched_df = unmatched_df.withColumn("loose_key", _normalize_key("key"))
    suggestions_df = skew_join(
        unmatched_df, candidates_df, ["table_name", "loose_key"], "inner"
    )
    return suggestions_df.drop("loose_key").withColumnRenamed("key", "requested_key")


def _normalize_key(key_column: str) -> Column:
    return lower(regexp_replace(key_column, r"[\s\p{Z}]", ""))
