"""End-to-end deployment: migration, load, call replay and grants as one restartable job."""

import hashlib
import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from maitre.access.policy import RESTAURANT_POLICY, Policy
from maitre.access.privileges import PRIVILEGES, expand_grants
from maitre.dates import RUN_TIME
from maitre.loads.loader import LOAD_OUTCOMES
from maitre.operators.changes import WorkingCopy
from maitre.operators.joins import union_all
from maitre.plans.migration import migrate
from maitre.plans.seeding import seed
from maitre.procedures.outcomes import OUTCOME_LOG
from maitre.procedures.replay import apply_calls, partition_by_procedure
from maitre.runtime.session import (
    build_compressed_write_session,
    build_aggregate_pushdown_session,
)
from maitre.schemas import STORED_TABLES
from maitre.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_REPORT = "run_report"
_RUN_MARKER_KEY = "deploy.run"


def deploy_database(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    policy: Policy = RESTAURANT_POLICY,
) -> DataFrame:
    """Migrate, load, replay calls and record grants; return the outcome counts for each stage.

    Every stage except the last is saved as a draft that is not visible to readers. Rerunning with
    the same ``output_dir`` resumes after the last completed stage, or raises ``ValueError`` if the
    source, ``run_time`` or policy differs. Grants are recorded, not enforced.
    """
    warehouse = Warehouse(
        build_compressed_write_session(spark), source_dir, output_dir, drafts=True
    )
    run_config = {
        "source": warehouse.source_dir,
        "run_time": run_time.isoformat(),
        "policy": hashlib.sha256(repr(policy).encode()).hexdigest(),
    }
    if (
        saved_config := warehouse.progress.get(_RUN_MARKER_KEY, run_config)
    ) != run_config:
        raise ValueError(
            f"{warehouse.folder} holds another deployment: {saved_config}, not {run_config}"
        )
    stages = {
        "migrate": _run_migration_stage,
        "load": partial(_run_load_stage, run_time=run_time),
        "calls": _run_replay_stage,
        "tables": partial(_finalize_deployment, warehouse=warehouse, policy=policy),
    }
    for stage, apply_stage in stages.items():
        progress_key = f"deploy.{stage}"
        if progress_key in warehouse.progress:
            log.info("Stage '%s' was finished by an earlier run", stage)
            continue
        log.info("Stage '%s' starts", stage)
        progress = {progress_key: "done", _RUN_MARKER_KEY: run_config}
        with warehouse.editing(progress=progress, draft=stage != "tables") as tables:
            apply_stage(tables)
            _copy_source_with_edits(tables, warehouse)
    return warehouse.opened_in(spark)[RUN_REPORT]


def _run_migration_stage(tables: WorkingCopy) -> None:
    outcome = "IF(backfilled, 'BACKFILLED', 'KEPT')"
    tables.put(
        RUN_REPORT,
        _count_stage_outcomes("migrate", migrate(tables), "table_name", outcome),
    )


def _run_load_stage(tables: WorkingCopy, run_time: datetime) -> None:
    seed(tables, tables["load_feed"], run_time)


def _run_replay_stage(tables: WorkingCopy) -> None:
    apply_calls(tables, partition_by_procedure(tables["call_log"]))


def _copy_source_with_edits(tables: WorkingCopy, warehouse: Warehouse) -> None:
    """Copy source tables and apply their shuffle-free edits in a single pass.

    The whole table must be copied anyway, so locating the files with edited keys saves nothing.
    """
    for name, change in list(tables.changes.items()):
        if (
            change.edits
            and change.is_shuffle_free()
            and not warehouse.holds_all_of(name)
        ):
            tables.put(name, change.result)


def _finalize_deployment(
    tables: WorkingCopy, warehouse: Warehouse, policy: Policy
) -> None:
    """Record the grants, copy the remaining source tables and complete the run report.

    Outcomes are counted from the persisted logs. Counting them in their own stages would
    recompute each log.
    """
    tables.put(PRIVILEGES, expand_grants(warehouse.spark, policy))
    for name in STORED_TABLES:
        if not warehouse.holds_all_of(name):
            tables.put(name, tables[name])
    stage_reports = [
        tables[RUN_REPORT].filter("stage = 'migrate'"),
        _count_stage_outcomes("load", tables[LOAD_OUTCOMES], "kind", "outcome"),
        _count_stage_outcomes("calls", tables[OUTCOME_LOG], "op", "outcome"),
        _sizes(warehouse),
    ]
    tables.put(RUN_REPORT, union_all(stage_reports))


def _count_stage_outcomes(
    stage: str, rows: DataFrame, item: str, outcome: str
) -> DataFrame:
    labelled = rows.selectExpr(f"{item} AS item", f"{outcome} AS outcome")
    counts = labelled.groupBy("item", "outcome").agg(count("*").alias("row_count"))
    return counts.selectExpr(f"'{stage}' AS stage", "*")


def _sizes(warehouse: Warehouse) -> DataFrame:
    saved_tables = warehouse.opened_in(
        build_aggregate_pushdown_session(warehouse.spark)
    )
    counts = union_all(
        saved_tables[name].selectExpr(f"'{name}' AS item", "count(*) AS size")
        for name in STORED_TABLES
    )
    # Parquet footers with no row groups yield a null count, but Spark optimizes away null checks
    # applied directly to a count.
    row_counts = counts.groupBy("item").agg(
        zeroifnull(F.sum("size")).alias("row_count")
    )
    return row_counts.selectExpr(
        "'tables' AS stage", "item", "'ROWS' AS outcome", "row_count"
    )
