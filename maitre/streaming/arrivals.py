"""Streaming sources: a landing directory for new files, or a backfill of a stored table."""

import math
from collections.abc import Iterator
from uuid import uuid4

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from maitre.runtime.limits import MAX_BATCH_BYTES
from maitre.runtime.session import clone_session
from maitre.runtime.sizes import estimate_size_bytes
from maitre.schemas import SCHEMAS
from maitre.sources.warehouse import Warehouse

MIN_BACKFILL_BATCHES = 3

# By default Spark skips files a week older than the newest, and moved or restored files keep their mtime.
_MAX_FILE_AGE = "36500d"

# When splitting a table, each task keeps one writer open per batch to avoid a shuffle or sort.
# Small row groups bound writer memory and let multiple tasks read each file in parallel.
_BATCH_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "parquet.block.size": str(8 * 2**20),
}


def read_file_stream(
    spark: SparkSession, path: str, table: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, oldest first, using the table's schema.

    Files of any age are read. Each micro-batch takes all new files, up to ``max_batch_bytes`` if set.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", _MAX_FILE_AGE)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


def iter_stream_sources(
    warehouse: Warehouse,
    table: str,
    arrivals_dir: str | None,
    order_by: str | None = None,
) -> Iterator[DataFrame]:
    """Yield the streaming sources that a job must process, in sequence.

    Read from ``arrivals_dir`` if provided. Otherwise backfill the stored table, in ascending
    ``order_by`` order if set. Micro-batches are limited in bytes, except that arriving files are
    batched together when order matters, since their modification times may not follow that order.
    """
    spark = warehouse.spark
    if arrivals_dir:
        yield read_file_stream(
            spark, arrivals_dir, table, None if order_by else MAX_BATCH_BYTES.of(spark)
        )
        return

    df = warehouse[table]
    progress_key = f"backfill.{table}.{order_by or 'unordered'}"
    size_bytes = estimate_size_bytes(df)
    num_batches = max(
        MIN_BACKFILL_BATCHES, math.ceil(size_bytes / MAX_BATCH_BYTES.of(spark))
    )
    if (
        not order_by
        and warehouse.input_path(table)
        and len(df.inputFiles()) >= MIN_BACKFILL_BATCHES
    ):
        yield read_file_stream(
            spark,
            warehouse.input_path(table),
            table,
            math.ceil(size_bytes / num_batches),
        )
        return

    # Split the table into batches only once, so a restart reads the same files.
    if progress_key not in warehouse.progress:
        relative_path = f"_backfill/{table}-{uuid4().hex}"
        tuned_warehouse = warehouse.opened_in(
            clone_session(spark, _BATCH_WRITE_SETTINGS)
        )
        _write_backfill_batches(
            tuned_warehouse[table],
            order_by,
            num_batches,
            f"{warehouse.folder}/{relative_path}",
        )
        warehouse.publish({}, progress={progress_key: [relative_path, num_batches]})
    relative_path, num_batches = warehouse.progress[progress_key]
    backfill_dir = f"{warehouse.folder}/{relative_path}"
    if order_by:
        # Using a glob also lets Spark replay an uncommitted batch from another directory.
        yield from (
            read_file_stream(spark, f"{backfill_dir}/batch={{{n}}}", table)
            for n in range(num_batches)
        )
    else:
        staged_df = spark.read.schema(df.schema).parquet(backfill_dir)
        yield read_file_stream(
            spark,
            backfill_dir,
            table,
            math.ceil(estimate_size_bytes(staged_df) / num_batches),
        )


def _write_backfill_batches(
    df: DataFrame, order_by: str | None, num_batches: int, path: str
) -> None:
    """Write files of at most one batch each, or one partition per batch by ``order_by`` range."""
    if not order_by:
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        return
    probabilities = [n / num_batches for n in range(1, num_batches)]
    boundaries = sorted(
        set(
            df.approxQuantile(order_by, probabilities, relativeError=0.03 / num_batches)
        )
    ) or [0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=order_by, outputCol="batch"
    )
    bucketed_df = bucketizer.transform(df).withColumn("batch", col("batch").cast("int"))
    bucketed_df.write.partitionBy("batch").parquet(path)
