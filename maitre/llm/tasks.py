"""Applies vectorized functions to a DataFrame's text column in size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from maitre.llm.documents import repartition_small_input
from maitre.runtime.files import SharedPath
from maitre.runtime.scratch import get_application_scratch

# Bounds Python worker memory, since intermediate arrays take tens of times the size of a slice.
SLICE_BYTES = 1_000_000

Columns = Mapping[str, np.ndarray | pa.Array]

_lock = Lock()
_apps_with_library: set[str] = set()


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``schema``, computed by ``func`` per batch of texts."""
    return explode_texts(df, lambda texts: (None, func(texts)), schema)


def explode_texts(
    df: DataFrame,
    func: Callable[..., tuple[np.ndarray | None, Columns]],
    schema: str,
    arg_columns: Sequence[str] = (),
) -> DataFrame:
    """Like ``map_texts``, but produce any number of output rows per text.

    ``func`` returns the input row index of each output row along with the new columns. The columns
    in ``arg_columns`` are passed to it after the texts and are also dropped from the output.
    """
    new_fields = StructType.fromDDL(schema).fields
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in new_fields}

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            texts = batch["text"].cast(pa.string())
            row_indices, results = func(texts, *(batch[name] for name in arg_columns))
            passthrough = batch.drop_columns(["text", *arg_columns])
            columns = {
                name: column if row_indices is None else column.take(row_indices)
                for name, column in zip(passthrough.schema.names, passthrough.columns)
            }
            new_columns = {
                name: pa.array(results[name]).cast(dtype)
                for name, dtype in arrow_types.items()
            }
            yield pa.record_batch(columns | new_columns)

    ship_library(df.sparkSession)
    sanitized = repartition_small_input(df).withColumn("text", make_valid_utf8("text"))
    passthrough_fields = df.drop("text", *arg_columns).schema.fields
    return sanitized.mapInArrow(
        process_partition, StructType([*passthrough_fields, *new_fields])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices where ``column`` holds at most ``target_bytes`` plus one value."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // target_bytes
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch[start:end]
        # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors, once per application, so tasks can import it.

    Skipped if the library was imported from an archive, as ``--py-files`` has already shipped it.
    """
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _apps_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        archive_path = SharedPath(
            spark,
            f"{get_application_scratch(spark).address}/{package_dir.name}-tasks.zip",
        )
        archive_path.create(buffer.getvalue())
        sc.addPyFile(archive_path.absolute())
        _apps_with_library.add(sc.applicationId)
