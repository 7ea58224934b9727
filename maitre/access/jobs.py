"""Jobs that evaluate logged calls and feed lines against the access policy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from maitre.access.policy import RESTAURANT_POLICY, Policy
from maitre.access.privileges import (
    PRIVILEGES,
    expand_grants,
    check_procedure_privileges,
    get_table_privileges,
    with_access_decision,
    with_access_checks,
)
from maitre.dates import RUN_TIME
from maitre.loads.loader import LOAD_OUTCOMES
from maitre.plans.seeding import seed
from maitre.procedures.jobs import read_call_results
from maitre.procedures.replay import apply_calls
from maitre.runtime.scratch import materialize
from maitre.sources.warehouse import Warehouse, open_tables

REFUSED_LINES = "refused_lines"


def effective_privileges(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    policy: Policy = RESTAURANT_POLICY,
) -> DataFrame:
    """Publish one row per granted privilege and count the calls for each procedure grant."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    warehouse.publish({PRIVILEGES: expand_grants(spark, policy)})
    grants_df = warehouse[PRIVILEGES]
    usage_df = _aggregate_call_usage(warehouse["call_log"]).withColumnRenamed(
        "op", "object_name"
    )
    return grants_df.join(usage_df, ["role_name", "object_name"], "left").selectExpr(
        *grants_df.columns,
        "IF(object_type = 'procedure', coalesce(calls, 0), NULL) AS calls"
    )


def authorize_requests(
    spark: SparkSession, source_dir: str, policy: Policy = RESTAURANT_POLICY
) -> DataFrame:
    """Classify each call and feed line as UNKNOWN_ROLE, UNKNOWN_ACTION, DENIED or ALLOWED."""
    tables = open_tables(spark, source_dir)
    calls_df = tables["call_log"].selectExpr("'call'", "cmd_seq", "role_name", "op")
    feed_df = tables["load_feed"].selectExpr("'feed'", "line_id", "role_name", "kind")
    requests_df = calls_df.union(feed_df).toDF(
        "origin", "request_id", "role_name", "action"
    )
    return with_access_decision(requests_df, policy).select(
        "origin", "request_id", "decision"
    )


def procedure_privilege_gaps(
    spark: SparkSession, source_dir: str, policy: Policy = RESTAURANT_POLICY
) -> DataFrame:
    """Report required and missing privileges, with call counts, per role and executable procedure.

    Procedures run with invoker rights, so a missing privilege makes an authorized call fail midway.
    """
    required_df = check_procedure_privileges(
        expand_grants(spark, policy), policy.call_needs
    )
    usage_df = _aggregate_call_usage(open_tables(spark, source_dir)["call_log"])
    joined_df = required_df.join(usage_df, ["role_name", "op"], "left")
    return joined_df.selectExpr(*required_df.columns, "coalesce(calls, 0) AS calls")


def table_privilege_usage(
    spark: SparkSession, source_dir: str, policy: Policy = RESTAURANT_POLICY
) -> DataFrame:
    """Report how often and how recently authorized calls required each granted table privilege.

    Privileges flagged as ``unused`` are candidates for revocation.
    """
    grants_df = expand_grants(spark, policy)
    table_grants_df = get_table_privileges(grants_df)
    usage_df = (
        _aggregate_call_usage(open_tables(spark, source_dir)["call_log"])
        .join(
            check_procedure_privileges(grants_df, policy.call_needs),
            ["role_name", "op"],
        )
        .groupBy(*table_grants_df.columns)
        .agg(F.sum("calls").alias("uses"), F.max("last_used").alias("last_used"))
    )
    return table_grants_df.join(usage_df, table_grants_df.columns, "left").selectExpr(
        *table_grants_df.columns,
        "coalesce(uses, 0) AS calls",
        "last_used",
        "uses IS NULL AS unused"
    )


def replay_authorized_calls(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    policy: Policy = RESTAURANT_POLICY,
) -> DataFrame:
    """Replay the call log with each caller's privileges. Denied calls are logged but not applied.

    A denied call does not affect the validation of later calls and consumes no id or number.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    with warehouse.editing() as tables:
        apply_calls(tables, with_access_checks(warehouse["call_log"], policy))
    return read_call_results(warehouse)


def load_authorized_feed(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    policy: Policy = RESTAURANT_POLICY,
) -> DataFrame:
    """Load the authorized feed lines and return the outcome of every line.

    An unauthorized line does not reserve a key, consume an id or reset an order. It is written to
    ``refused_lines`` with its role and access decision, which is also recorded as its outcome.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    feed_df = warehouse["load_feed"]
    with warehouse.editing() as tables:
        requests_df = feed_df.selectExpr("*", "'feed' AS origin", "kind AS action")
        decisions_df = materialize(
            with_access_decision(requests_df, policy).select(
                *feed_df.columns, "decision"
            )
        )
        rejected_df = decisions_df.filter("decision != 'ALLOWED'")
        seed(
            tables,
            decisions_df.filter("decision = 'ALLOWED'").drop("decision"),
            run_time,
        )
        tables.insert(
            LOAD_OUTCOMES,
            rejected_df.selectExpr("line_id", "kind", "decision AS outcome"),
        )
        tables.insert_missing(REFUSED_LINES, rejected_df, ["line_id"])
    return warehouse[LOAD_OUTCOMES]


def _aggregate_call_usage(calls_df: DataFrame) -> DataFrame:
    return calls_df.groupBy("role_name", "op").agg(
        count("*").alias("calls"), F.max("sent_at").alias("last_used")
    )
