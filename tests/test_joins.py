"""Tests for lookup joins and skew handling with adaptive query execution (AQE)."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, struct

from maitre.operators.joins import look_up, deduplicate_by_key, skew_join
from maitre.runtime.scratch import materialize
from maitre.sources.warehouse import open_tables
from maitre.views import lines_with_orders
from tests.support.plans import get_physical_plan
from tests.support.tables import bag


def test_lookup_selects_lowest_id_and_never_matches_null_keys(frame):
    lookup_df = frame(
        [(2, "a", 20), (1, "a", None), (3, None, 30)], "id bigint, key string, size int"
    )
    requests_df = frame([("a",), ("A",), (None,)], "key string")
    joined_df = skew_join(
        requests_df,
        deduplicate_by_key(lookup_df, "key", row_id="id", seats="size"),
        "key",
    )
    assert bag(joined_df) == bag(
        [("a", 1, None), ("A", None, None), (None, None, None)]
    )


def test_small_batch_prefilters_lookup_table_before_shuffle(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    lookup_df = materialize(
        spark.range(100_000).selectExpr("id", "string(id) AS key", "1 AS unused")
    )
    requests_df = materialize(spark.range(0, 2, 1, 1).selectExpr("string(id) AS key"))
    joined_df = look_up(
        requests_df, key=deduplicate_by_key(lookup_df, "key", row_id="id")
    )
    joined_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("partial_min_by") < plan.index("LeftSemi, BuildRight")
    assert "unused" not in plan
    assert bag(joined_df) == bag([("0", 0), ("1", 1)])


def test_large_batch_lookup_skips_prefilter(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    lookup_df = materialize(spark.range(100).selectExpr("id", "string(id) AS key"))
    plan = get_physical_plan(
        look_up(
            lookup_df.select("key"),
            key=deduplicate_by_key(lookup_df, "key", row_id="id"),
        )
    )
    assert (plan.count("Exchange"), plan.count("FileScan")) == (3, 2)


def test_null_key_filters_are_pushed_down_to_scans(spark, sample_dir):
    plan = get_physical_plan(lines_with_orders(open_tables(spark, sample_dir)))
    assert all(
        f"PushedFilters: [IsNotNull({key})]" in plan for key in ("order_id", "id")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skewed_key_is_split_when_joining_to_aggregate(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 12).withColumn(
        "key", expr("IF(id % 3 = 0, 0, id)")
    )
    counts_df = spark.range(90_000).groupBy(col("id").alias("key")).count()
    joined_df = skew_join(skewed_df, counts_df, "key", how).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes_df = joined_df.groupBy("task").agg(
        count("*").alias("rows"), F.max(struct(*joined_df.columns))
    )
    assert max(row["rows"] for row in partition_sizes_df.collect()) < 90_000 / 10
