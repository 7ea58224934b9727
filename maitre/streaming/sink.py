"""Streaming sink that commits each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from maitre.operators.changes import WorkingCopy
from maitre.runtime.scratch import materialize, scratch_scope
from maitre.sources.tables import create_empty_df
from maitre.sources.warehouse import Warehouse


@dataclass(frozen=True)
class PublishingStream:
    """Applies each micro-batch of the ``rows`` stream to a warehouse and commits the changes.

    The batch ID is committed together with the changes. If the query stops between that commit and
    Spark's checkpoint, the replayed batch is detected and skipped, so nothing is lost or applied
    twice.

    ``condense`` optionally reduces a batch before ``save`` materializes it for ``apply_batch``. If
    ``rows`` is a streaming aggregation, each batch contains only the updated groups.
    """

    name: str
    rows: DataFrame
    warehouse: Warehouse
    apply_batch: Callable[[WorkingCopy, DataFrame], None]
    condense: Callable[[DataFrame], DataFrame] | None = None
    save: Callable[[DataFrame, SparkSession], DataFrame] = materialize

    def start(self, interval: str) -> StreamingQuery:
        """Start a long-running query that processes any new data every ``interval``."""
        return self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Process all available data and stop. Output tables are created even if there is none."""
        self._start(availableNow=True).awaitTermination()
        if self._mark not in self.warehouse.progress:
            self._publish(
                create_empty_df(self.warehouse.spark, self.rows.schema.toDDL()),
                batch_id=-1,
            )

    @property
    def _mark(self) -> str:
        return f"stream.{self.name}"

    def _start(self, **trigger_options) -> StreamingQuery:
        writer = self.rows.writeStream.foreachBatch(self._publish).outputMode("update")
        checkpoint_dir = f"{self.warehouse.folder}/_streams/{self.name}"
        return writer.trigger(**trigger_options).start(
            checkpointLocation=checkpoint_dir
        )

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        last_batch_id = self.warehouse.progress.get(self._mark)
        with scratch_scope(spark):
            # Evaluate replayed batches too, so that the streaming state is still updated.
            materialized_df = self.save(
                self.condense(batch_df) if self.condense else batch_df, spark
            )
            if last_batch_id is None or batch_id > last_batch_id:
                tables = WorkingCopy(self.warehouse)
                self.apply_batch(tables, materialized_df)
                self.warehouse.publish(tables, progress={self._mark: batch_id})
