"""Full seed load: apply all feed lines that insert rows, followed by the order resets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from maitre.dates import RUN_TIME
from maitre.loads.feed import KEY_FIELDS
from maitre.loads.loader import LOAD_OUTCOMES, apply_feed
from maitre.operators.changes import WorkingCopy
from maitre.sources.warehouse import Warehouse

# Dish deletion runs as a separate job, because a second load would reinsert the deleted dishes.
_SEEDED_KINDS = [kind for kind in KEY_FIELDS if kind != "dish_delete"]


def seed(tables: WorkingCopy, feed: DataFrame, run_time: datetime = RUN_TIME) -> None:
    """Load ``feed`` and log each line's outcome in ``load_outcomes``. Non-seed kinds are IGNORED."""
    loaded = apply_feed(tables, feed, _SEEDED_KINDS, run_time).select(
        "line_id", "kind", "outcome"
    )
    skipped_lines = feed.filter(~col("kind").isin(_SEEDED_KINDS))
    ignored = skipped_lines.selectExpr("line_id", "kind", "'IGNORED' AS outcome")
    tables.put(LOAD_OUTCOMES, loaded.unionByName(ignored))


def seed_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge the feed into the tables in dependency order and publish all eight together.

    Clients, waiters and the catalog are loaded first, then recipe links and new orders, and finally
    the order resets. Reloading the same feed is idempotent. Returns each line's outcome.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    with warehouse.editing() as tables:
        seed(tables, warehouse["load_feed"], run_time)
    return warehouse[LOAD_OUTCOMES]
