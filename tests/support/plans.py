"""Helpers for inspecting physical query plans and their execution metrics."""

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows read from files, after skipping by Parquet statistics."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        (executed_df := df.select("*")).collect()
    finally:
        conf.set("spark.sql.adaptive.enabled", "true")
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    scans = [node for node in nodes if "parquet" in node.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows written across all of its shuffles."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        (executed_df := df.select("*")).collect()
    finally:
        conf.set("spark.sql.adaptive.enabled", "true")
    return sum_shuffle_records(executed_df._jdf.queryExecution().executedPlan())
