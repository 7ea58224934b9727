"""Session settings that limit the workload per task. They do not affect results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class ConfigurableLimit(NamedTuple):
    """A size limit that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for ``spark``, or the default if unset."""
        limit = int(spark.conf.get(self.setting, str(self.default)))
        if limit < 1:
            raise ValueError(f"{self.setting} must be at least 1, not {limit}")
        return limit


# Minimum rows per slice when splitting a hot key.
MIN_SLICE_ROWS = ConfigurableLimit("spark.maitre.minSliceRows", 50_000)

# Maximum rows per key that are folded sequentially in a single step.
MAX_FOLD_ROWS = ConfigurableLimit("spark.maitre.maxFoldRows", 65_536)

# Maximum rows of one graph or cluster that a Python task processes in memory.
MAX_TASK_ROWS = ConfigurableLimit("spark.maitre.maxTaskRows", 1_000_000)

# Soft limit on the input file bytes per streaming micro-batch.
MAX_BATCH_BYTES = ConfigurableLimit("spark.maitre.maxBatchBytes", 64 * 2**30)

# Maximum number of 64-bit slots in a broadcast filter used to prune rows before a shuffle.
MAX_FILTER_SLOTS = ConfigurableLimit("spark.maitre.maxFilterSlots", 2**20)
