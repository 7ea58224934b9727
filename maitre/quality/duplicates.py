"""Deduplicate clients by merging registrations that belong to the same person."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, zeroifnull

from maitre.operators.changes import WorkingCopy
from maitre.operators.constraints import count_children, find_duplicate_keys
from maitre.operators.joins import skew_join
from maitre.runtime.scratch import materialize
from maitre.sources.warehouse import Warehouse

MERGED_CLIENTS = "merged_clients"

_DETAIL_COLUMNS = ["client_code", "full_name", "card_number"]
_REFERENCING_TABLES = {"restaurant_order": "order_count", "reservation": "reservations"}


def deduplicate_clients(tables: WorkingCopy) -> None:
    """Keep the lowest client id per passport and record the id mapping in ``merged_clients``."""
    clients_df = tables["restaurant_client"].withColumn(
        "person", expr("nullif(trim(passport), '')")
    )
    first_non_null_exprs = (
        f"min_by({column}, nvl2({column}, id, NULL)) AS {column}"
        for column in _DETAIL_COLUMNS
    )
    canonical_df = materialize(
        find_duplicate_keys(
            clients_df,
            ["person"],
            *map(expr, ["min(id) AS client_id", *first_non_null_exprs]),
        )
    )
    matched_df = skew_join(
        clients_df, canonical_df.select("person", "client_id"), "person", "inner"
    )
    duplicates_df = materialize(
        matched_df.filter("id != client_id").selectExpr(
            "id AS removed_id", "client_code AS removed_code", "client_id"
        )
    )
    tables.delete("restaurant_client", duplicates_df.selectExpr("removed_id AS id"))
    tables.update(
        "restaurant_client",
        canonical_df.selectExpr("client_id AS id", *_DETAIL_COLUMNS),
        "id",
    )

    id_mapping_df = duplicates_df.selectExpr(
        "removed_id AS client_id", "client_id AS successor"
    )
    for name in (*_REFERENCING_TABLES, MERGED_CLIENTS):
        if name in tables:
            tables.edit(
                name,
                id_mapping_df.select("client_id"),
                partial(_remap_client_ids, moves=id_mapping_df),
            )
    tables.insert(MERGED_CLIENTS, duplicates_df)


def merge_duplicate_clients(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge clients with the same passport; return the remaining clients with reference counts.

    Passports are compared exactly after trimming spaces, and blank passports never match. Orders
    and reservations are reassigned to the canonical client, whose null code, name or card number
    is filled from the earliest registration that has one. The merge is idempotent.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    with warehouse.editing() as tables:
        deduplicate_clients(tables)
    clients_df = warehouse["restaurant_client"]
    for name, count_column in {
        MERGED_CLIENTS: "replaced",
        **_REFERENCING_TABLES,
    }.items():
        joined_df = clients_df.join(
            count_children(warehouse[name], "client_id"), "id", "left"
        )
        clients_df = joined_df.withColumn(count_column, zeroifnull("row_count")).drop(
            "row_count"
        )
    return clients_df.selectExpr(
        "id AS client_id",
        *_DETAIL_COLUMNS,
        "replaced + 1 AS registrations",
        *_REFERENCING_TABLES.values(),
    )


def _remap_client_ids(rows: DataFrame, moves: DataFrame) -> DataFrame:
    joined_df = skew_join(rows, moves, "client_id")
    return joined_df.withColumn("client_id", coalesce("successor", "client_id")).drop(
        "successor"
    )
