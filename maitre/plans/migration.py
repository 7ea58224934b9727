"""Schema migration that backfills client and order business keys and adds the recipe tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit

from maitre.functions.keys import default_client_code, default_order_number
from maitre.operators.changes import WorkingCopy, add_column_if_absent, update_where
from maitre.operators.constraints import find_null_values, find_duplicate_keys
from maitre.operators.joins import skew_join, union_all
from maitre.runtime.scratch import materialize
from maitre.schemas import BUSINESS_KEYS, SCHEMAS
from maitre.sources.tables import create_literal_df, create_empty_df
from maitre.sources.warehouse import Warehouse

KEY_CONFLICTS = "key_clashes"
KEY_CONSTRAINTS = "key_constraints"
RENAMED_KEYS = "renamed_keys"

_BACKFILLS = {
    "restaurant_client": default_client_code,
    "restaurant_order": default_order_number,
}
_NEW_TABLES = ("ingredient", "menu_ingredient")
_KEY_COLUMNS = ["table_name", "business_key"]
# A prefix plus the row's hexadecimal id forms a key of at most 20 characters.
_DUPLICATE_PREFIXES = ["DUP-", *(f"D{number:02d}-" for number in range(1, 100))]


def migrate(tables: WorkingCopy) -> DataFrame:
    """Backfill missing keys, record the satisfied constraints and create missing recipe tables.

    Returns each client's and order's ``business_key`` and whether it was ``backfilled``. Duplicate
    keys do not fail the migration: they are listed in ``key_clashes``, and their column is not
    recorded as unique in ``key_constraints``. The migration is idempotent.
    """
    keys = union_all(_backfill(tables, name) for name in _BACKFILLS)
    id_range = (F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    conflicts = materialize(find_duplicate_keys(keys, _KEY_COLUMNS, *id_range))
    tables.put(KEY_CONFLICTS, conflicts)
    tables.put(KEY_CONSTRAINTS, _get_satisfied_constraints(conflicts))
    for name in _NEW_TABLES:
        tables.put_if_absent(name, create_empty_df(keys.sparkSession, SCHEMAS[name]))
    return keys


def migrate_schema(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill client codes and order numbers, publish the tables and return each row's key.

    The ``clashes`` column is true if another row in the same table has exactly the same key.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    with warehouse.editing() as tables:
        keys = migrate(tables)
    flagged = skew_join(keys, warehouse[KEY_CONFLICTS], _KEY_COLUMNS)
    return flagged.selectExpr(*keys.columns, "row_count IS NOT NULL AS clashes")


def repair_key_clashes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate and assign new keys to duplicates so that both business keys are unique.

    The row with the lowest id keeps its key. Lookups already resolve to that row, and the others
    get unused keys, so no caller is affected. Returns ``renamed_keys``, the log of all key changes.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    with warehouse.editing() as tables:
        keys = migrate(tables)
        duplicates = skew_join(
            keys, tables[KEY_CONFLICTS], _KEY_COLUMNS, "left_semi", "id > first_id"
        )
        duplicates = duplicates.selectExpr(
            "table_name", "id", "business_key AS old_key"
        )
        renamed = _with_unused_keys(duplicates, keys)
        for name in _BACKFILLS:
            updates = renamed.filter(f"table_name = '{name}'")
            tables.update(
                name,
                updates.selectExpr("id", f"new_key AS {BUSINESS_KEYS[name]}"),
                "id",
            )
        tables.insert(RENAMED_KEYS, renamed)
        migrate(tables)
    return warehouse[RENAMED_KEYS]


def _with_unused_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a ``new_key`` that does not collide with ``keys``, trying each prefix in turn."""
    existing = keys.selectExpr(
        "table_name", "business_key AS new_key", "true AS is_taken"
    ).distinct()
    renamed = []
    for prefix in _DUPLICATE_PREFIXES:
        candidates = rows.withColumn("new_key", concat(lit(prefix), F.hex("id")))
        used_keys = existing.filter(col("new_key").startswith(prefix))
        checked = materialize(
            skew_join(candidates, used_keys, ["table_name", "new_key"])
        )
        renamed.append(checked.filter("is_taken IS NULL").drop("is_taken"))
        if (rows := checked.filter("is_taken").drop("is_taken")).isEmpty():
            return union_all(renamed)
    raise RuntimeError("Every replacement key of some row is taken")


def _backfill(tables: WorkingCopy, name: str) -> DataFrame:
    key = BUSINESS_KEYS[name]
    existing = add_column_if_absent(tables[name], key, "string")
    flagged = existing.withColumn("backfilled", isnull(key))
    filled = update_where(flagged, col("backfilled"), {key: _BACKFILLS[name]("id")})
    # Rewrite a previously migrated table only if it has new null keys.
    if KEY_CONSTRAINTS not in tables or not find_null_values(existing, key).isEmpty():
        tables.put(name, filled.drop("backfilled"))
    return filled.selectExpr(
        f"'{name}' AS table_name", "id", f"{key} business_key", "backfilled"
    )


def _get_satisfied_constraints(conflicts: DataFrame) -> DataFrame:
    constraints = [
        {"table_name": name, "column_name": BUSINESS_KEYS[name], "rule": rule}
        for name in _BACKFILLS
        for rule in ("NOT NULL", "UNIQUE")
    ]
    schema = "table_name string, rule string, column_name string"
    violated = conflicts.selectExpr("table_name", "'UNIQUE' AS rule").distinct()
    return create_literal_df(conflicts.sparkSession, constraints, schema).join(
        violated, violated.columns, "anti"
    )
