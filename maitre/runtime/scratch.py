"""Intermediate tables on shared cluster storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from maitre.runtime.files import OwnedFolder
from maitre.runtime.session import with_settings

# Each task keeps one writer open per partition value to avoid a sort. Small row groups bound its memory.
_PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "parquet.block.size": str(2**23),
}

_lock = RLock()
_application_scratch: dict[tuple[str, str], OwnedFolder] = {}
_scoped_scratch: ContextVar[OwnedFolder | None] = ContextVar(
    "scoped_scratch", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="maitre-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, using ``spark`` if provided.

    This truncates the lineage like a checkpoint. It also gives downstream steps column
    pruning and accurate size statistics, which Spark uses to choose broadcast joins.
    """
    spark = spark or rows.sparkSession
    scratch_dir = _scoped_scratch.get() or get_application_scratch(spark)
    path = f"{scratch_dir.address}/{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitioned(
    rows: DataFrame, partition_col: str, spark: SparkSession | None = None
) -> DataFrame:
    """Like ``materialize``, but partition the output by the low-cardinality ``partition_col``.

    Filters on that column benefit from partition pruning. Its empty strings are read back as null.
    """
    spark = spark or rows.sparkSession
    scratch_dir = _scoped_scratch.get() or get_application_scratch(spark)
    path = f"{scratch_dir.address}/{uuid4().hex}"
    with_settings(rows, _PARTITIONED_WRITE_SETTINGS).write.partitionBy(
        partition_col
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized inside the block on exit.

    Outside any scope, intermediate tables are kept until the application exits.
    """
    scratch_dir = OwnedFolder(spark, get_checkpoint_dir(spark), "scratch")
    token = _scoped_scratch.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        scratch_dir.remove()


def get_application_scratch(spark: SparkSession) -> OwnedFolder:
    """Get or create the shared scratch directory that is removed when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if cache_key not in _application_scratch:
            _application_scratch[cache_key] = OwnedFolder(
                spark, checkpoint_dir, "scratch"
            )
            _application_scratch[cache_key].remove_at_exit()
        return _application_scratch[cache_key]
