"""Reports conflicting feed values that an insert-only load would silently discard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from maitre.loads.feed import KEY_FIELDS, parse_feed_lines
from maitre.loads.stages import KEYED_KINDS
from maitre.operators.changes import Tables
from maitre.operators.joins import deduplicate_by_key, skew_join, union_all
from maitre.schemas import BUSINESS_KEYS
from maitre.sources.warehouse import open_tables


def load_conflict_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """List incoming feed values that differ from the stored values for the same key.

    Numbers are compared by value, and lines with an unparseable number are skipped. Comparisons
    are null-safe.
    """
    tables = open_tables(spark, source_dir)
    lines = parse_feed_lines(tables["load_feed"]).filter(
        "problem IS DISTINCT FROM 'BAD_NUMBER'"
    )
    kinds = [kind for kind, spec in KEYED_KINDS.items() if spec.fields]
    return union_all(_find_field_conflicts(tables, lines, kind) for kind in kinds)


def _find_field_conflicts(tables: Tables, lines: DataFrame, kind: str) -> DataFrame:
    table, fields, _ = KEYED_KINDS[kind]
    key = BUSINESS_KEYS[table]
    existing = deduplicate_by_key(
        tables[table], key, row_id="id", **{f"stored_{f}": f for f in fields}
    )
    incoming = lines.filter(f"kind = '{kind}'").withColumnRenamed(
        *KEY_FIELDS[kind], key
    )
    comparisons = [
        struct(
            lit(field).alias("column_name"),
            "row_id",
            col(f"stored_{field}").cast("string").alias("stored_value"),
            col(field).cast("string").alias("offered_value"),
        )
        for field in fields
    ]
    return (
        skew_join(incoming, existing, key, "inner")
        .select("line_id", inline(array(*comparisons)))
        .filter("stored_value IS DISTINCT FROM offered_value")
    )
