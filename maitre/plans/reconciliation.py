"""Compare two versions of the tables row by row, independently of any log or feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct, when

from maitre.operators.changes import Tables
from maitre.operators.joins import union_all
from maitre.plans.deployment import deploy_database
from maitre.runtime.scratch import new_scratch_path
from maitre.runtime.session import (
    build_compressed_write_session,
    build_aggregate_pushdown_session,
)
from maitre.schemas import STORED_TABLES
from maitre.sources.tables import create_empty_df
from maitre.sources.warehouse import Warehouse, open_tables


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a row diff with ``change_type``, ``before``, ``after``, ``columns`` and ``row_count``.

    Tables with an ``id`` are joined on it, and ``columns`` lists the updated columns. Other tables
    are compared on all columns, and ``row_count`` is the number of copies inserted or deleted.
    Comparisons are null-safe.
    """
    columns = before.columns
    if "id" not in columns:
        signed = before.withColumn("surplus", lit(-1)).union(
            after.select(*columns, lit(1))
        )
        deltas = (
            signed.groupBy(*columns)
            .agg(F.sum("surplus").alias("surplus"))
            .filter("surplus != 0")
        )
        return deltas.select(
            expr("IF(surplus > 0, 'inserted', 'deleted') AS change_type"),
            when(col("surplus") < 0, struct(*columns)).alias("before"),
            when(col("surplus") > 0, struct(*columns)).alias("after"),
            array().cast("array<string>").alias("columns"),
            F.abs("surplus").alias("row_count"),
        )
    # Build the structs after the join, since flat columns take less space in a shuffle.
    old = before.withColumn("_present", lit(True)).alias("before")
    new = after.withColumn("_present", lit(True)).alias("after")
    struct_exprs = [
        f"IF({side}._present, struct({', '.join(f'{side}.{name}' for name in columns)}), NULL) {side}"
        for side in ("before", "after")
    ]
    joined = old.join(new, expr("before.id = after.id"), "full").selectExpr(
        *struct_exprs
    )
    changed = ", ".join(
        f"IF(before.{name} <=> after.{name}, NULL, '{name}')" for name in columns
    )
    return joined.filter("before IS DISTINCT FROM after").selectExpr(
        "IF(before IS NULL, 'inserted', IF(after IS NULL, 'deleted', 'updated')) AS change_type",
        "before",
        "after",
        f"IF(before.id = after.id, array_compact(array({changed})), array()) AS columns",
        "1L AS row_count",
    )


def compare_versions(before: Tables, after: Tables, report: Warehouse) -> DataFrame:
    """Publish each ``<table>_differences`` to ``report``; return counts by change type and column.

    A table missing from a version is treated as empty. ``column_name`` is '*' for row-level counts.
    """

    def get_table(version: Tables, name: str) -> DataFrame:
        return (
            version[name]
            if name in version
            else create_empty_df(report.spark, STORED_TABLES[name])
        )

    diffs = {
        name: diff_rows(get_table(before, name), get_table(after, name))
        for name in STORED_TABLES
    }
    report.publish({f"{name}_differences": rows for name, rows in diffs.items()})

    changes = union_all(
        report[f"{name}_differences"]
        .drop("before", "after")
        .withColumn("table_name", lit(name))
        for name in STORED_TABLES
    )
    before_counts = union_all(
        get_table(before, name).selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count"
        )
        for name in STORED_TABLES
    )
    column_name = expr("explode(array_append(coalesce(columns, array()), '*'))")
    counts = (
        union_all([changes, before_counts.withColumn("change_type", lit("unchanged"))])
        .withColumn("column_name", column_name)
        .groupBy("table_name", "change_type", "column_name")
        .agg(F.sum("row_count").alias("row_count"))
    )
    # The unchanged count is the original row count minus updated and deleted rows.
    is_modified = "column_name = '*' AND change_type IN ('updated', 'deleted')"
    modified_count = (
        f"sum(IF({is_modified}, row_count, 0)) OVER (PARTITION BY table_name)"
    )
    net_count = expr(f"row_count - IF(change_type = 'unchanged', {modified_count}, 0)")
    return counts.withColumn("row_count", net_count).filter("row_count > 0")


def reconcile_deployment(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    deployed_dir: str | None = None,
) -> DataFrame:
    """Count the rows that a deployment inserted, deleted, updated and left unchanged, per table.

    The source is compared with ``deployed_dir`` or, if omitted, a trial deployment in scratch
    space. Neither is modified. The differing rows are published with their before and after values.
    """
    if deployed_dir is None:
        deployed_dir = new_scratch_path(spark, "trial")
        deploy_database(spark, source_dir, deployed_dir)
    session = build_compressed_write_session(build_aggregate_pushdown_session(spark))
    before = open_tables(session, source_dir)
    after = open_tables(session, deployed_dir)
    return compare_versions(before, after, Warehouse(spark, None, output_dir))
