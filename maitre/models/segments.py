"""Client segmentation by recency, frequency and monetary value (RFM)."""

from datetime import datetime

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    datediff,
    expr,
    get,
    isnotnull,
    lit,
    stddev_pop,
    struct,
)

from maitre.dates import RUN_TIME
from maitre.functions.money import money_sum
from maitre.functions.times import timestamp_literal
from maitre.operators.changes import Tables
from maitre.runtime.scratch import materialize, scratch_scope
from maitre.sources.warehouse import Warehouse
from maitre.views import orders_with_totals

SEGMENTS = "client_segments"
PROFILES = "segment_profiles"

_RFM_COLUMNS = ("recency_days", "order_count", "spend")
_SEED = 7


def segment_clients(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    num_segments: int = 5,
) -> DataFrame:
    """Cluster clients by the recency, frequency and value of their orders before ``run_time``.

    K-means runs on the log-transformed, standardised RFM metrics, and segments are numbered by
    ascending spend. ``segment_profiles`` holds each segment's size, centroid and mean metrics.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    with scratch_scope(spark):
        warehouse.publish(segment(warehouse, run_time, num_segments))
    return warehouse[SEGMENTS]


def segment(
    tables: Tables, run_time: datetime, num_segments: int
) -> dict[str, DataFrame]:
    """Return the segmented clients and the segment profiles, keyed by table name."""
    now = timestamp_literal(run_time)
    rfm = materialize(
        orders_with_totals(tables)
        .filter(isnotnull("client_id") & (F.col("order_time") < now))
        .groupBy("client_id")
        .agg(
            datediff(now, F.max("order_time")).alias("recency_days"),
            count("*").alias("order_count"),
            money_sum(F.col("value")).alias("spend"),
        )
    )
    segmented = _cluster(
        rfm.withColumn("point", _standardise_features(rfm)), num_segments
    )
    profiles = segmented.groupBy("segment").agg(
        count("*").alias("clients"),
        array(*(avg(get("point", axis)) for axis in range(len(_RFM_COLUMNS)))).alias(
            "centre"
        ),
        *(expr(f"avg(double({name})) AS mean_{name}") for name in _RFM_COLUMNS),
    )
    return {SEGMENTS: segmented.drop("point"), PROFILES: profiles}


def _standardise_features(rfm: DataFrame) -> Column:
    """Scale the log-transformed metrics to mean 0 and variance 1. Constant features become 0."""
    log_features = [
        expr(f"log1p(greatest(double({name}), 0))") for name in _RFM_COLUMNS
    ]
    stats = rfm.select(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        )
    ).first()
    scaled_features = [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_features, stats)
    ]
    return array(*scaled_features)


def _cluster(points: DataFrame, num_segments: int) -> DataFrame:
    if points.isEmpty():
        return points.withColumn("segment", lit(0))
    vectors = points.withColumn("features", array_to_vector("point"))
    # The initial centroids are sampled by row position, so make the row order deterministic.
    ordered = vectors.repartition("client_id").sortWithinPartitions("client_id")
    kmeans = KMeans(
        predictionCol="cluster", k=num_segments, seed=_SEED, maxIter=40, tol=0.01
    )
    model = kmeans.fit(ordered)
    centroid_spends = [centroid[-1] for centroid in model.clusterCenters()]
    segment_ids = lit(np.argsort(np.argsort(centroid_spends)).tolist())
    segmented = model.transform(vectors).withColumn(
        "segment", get(segment_ids, "cluster")
    )
    return segmented.drop("features", "cluster")
