"""SparkSession builders and the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# These settings affect only performance and skew handling, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One replay compiles several hundred classes, and a stream reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("maitre")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` and apply ``settings`` without affecting the original session."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to a cloned session, so ``settings`` apply only to actions on the result."""
    cloned_session = clone_session(df.sparkSession, settings)
    dataset_cls = getattr(cloned_session._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_cls.ofRows(cloned_session._jsparkSession, df._jdf.logicalPlan()),
        cloned_session,
    )


def build_compressed_write_session(spark: SparkSession) -> SparkSession:
    """Return a session for full-table rewrites that uses zstd unless a codec is already set."""
    codec_key = "spark.sql.parquet.compression.codec"
    return clone_session(spark, {codec_key: spark.conf.get(codec_key, "zstd")})


def build_aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Return a session that computes full-table row counts from Parquet footers.

    With aggregate pushdown, the count of an empty table may be null.
    """
    # Only the DataSource V2 reader supports aggregate pushdown.
    return clone_session(
        spark,
        {
            "spark.sql.sources.useV1SourceList": "",
            "spark.sql.parquet.aggregatePushdown": "true",
        },
    )
