"""DataFrame size estimates that don't trigger a Spark job. Used only to skip unnecessary work."""

from pyspark.sql import DataFrame, SparkSession


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: near the file size for scans, inflated after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough for Spark to broadcast automatically."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether ``df`` fits in one input partition (``spark.sql.files.maxPartitionBytes``)."""
    max_partition_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return estimate_size_bytes(df) <= max_partition_bytes
