"""Expand a policy into lookup tables and authorize requests against them, denying by default.

The lookup tables scale with the in-memory policy, not with the number of requests. They are
therefore broadcast, so a log of any size can be authorized without a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, expr, lit, when

from maitre.access.policy import ALL, RequiredPrivileges, Policy
from maitre.functions.rules import first_violation
from maitre.runtime.scratch import materialize
from maitre.sources.tables import create_literal_df

PRIVILEGES = "privileges"

_GRANT_SCHEMA = "roles array<string>, privileges array<string>, object_type string, objects array<string>"


def expand_grants(spark: SparkSession, policy: Policy) -> DataFrame:
    """Return one row per granted (``role_name``, ``object_type``, ``object_name``, ``privilege``)."""
    grants = [
        (
            grant._replace(objects=policy.objects[grant.object_type])
            if tuple(grant.objects) == ALL
            else grant
        )
        for grant in policy.grants
    ]
    return (
        create_literal_df(spark, (grant._asdict() for grant in grants), _GRANT_SCHEMA)
        .withColumn("role_name", explode("roles"))
        .withColumn("object_name", explode("objects"))
        .selectExpr(
            "role_name",
            "object_type",
            "object_name",
            "explode(privileges) AS privilege",
        )
        .distinct()
    )


def get_table_privileges(grants_df: DataFrame) -> DataFrame:
    """Return the table grants as (``role_name``, ``table_name``, ``privilege``) rows."""
    table_grants_df = grants_df.filter("object_type = 'table'")
    return table_grants_df.selectExpr(
        "role_name", "object_name AS table_name", "privilege"
    )


def get_executable_procedures(grants_df: DataFrame) -> DataFrame:
    """Return the (``role_name``, ``op``) pairs where the role has both schema USAGE and EXECUTE."""
    return (
        grants_df.filter("object_type = 'procedure' AND privilege = 'EXECUTE'")
        .selectExpr("role_name", "object_name AS op")
        .join(_get_roles_with_schema_usage(grants_df), "role_name", "left_semi")
    )


def check_procedure_privileges(
    grants_df: DataFrame, requirements: RequiredPrivileges
) -> DataFrame:
    """List each executable procedure's required table privileges; ``is_gap`` flags missing ones."""
    table_grants_df = get_table_privileges(grants_df)
    return (
        get_executable_procedures(grants_df)
        .join(
            _build_required_privileges(
                grants_df.sparkSession, requirements
            ).withColumnRenamed("action", "op"),
            "op",
        )
        .join(
            table_grants_df.withColumn("held", lit(True)),
            table_grants_df.columns,
            "left",
        )
        .selectExpr(
            "role_name", "op", "table_name", "privilege", "held IS NULL AS is_gap"
        )
    )


def with_access_checks(calls_df: DataFrame, policy: Policy) -> DataFrame:
    """Add nullable error codes: ``barrier`` (EXECUTE/SELECT denied) and ``denial`` (write denied)."""
    grants_df = expand_grants(calls_df.sparkSession, policy)
    gaps_df = (
        check_procedure_privileges(grants_df, policy.call_needs)
        .filter("is_gap")
        .groupBy("role_name", "op")
        .agg(
            expr("bool_or(privilege = 'SELECT') AS cannot_read"),
            expr("min(nullif(privilege, 'SELECT')) || '_DENIED' AS denial"),
        )
    )
    permissions_df = get_executable_procedures(grants_df).join(
        gaps_df, ["role_name", "op"], "left"
    )
    permissions_df = materialize(permissions_df.withColumn("may_execute", lit(True)))
    precheck_rules = {
        "EXECUTE_DENIED": "may_execute IS NULL",
        "SELECT_DENIED": "cannot_read",
    }
    return calls_df.join(broadcast(permissions_df), ["role_name", "op"], "left").select(
        *calls_df.columns, first_violation(precheck_rules).alias("barrier"), "denial"
    )


def with_access_decision(requests_df: DataFrame, policy: Policy) -> DataFrame:
    """Add a ``decision`` column based on each request's ``origin``, ``role_name`` and ``action``.

    A 'call' requires only EXECUTE. A 'feed' line requires all table privileges listed for its kind.
    """
    spark = requests_df.sparkSession
    grants_df = expand_grants(spark, policy)
    allowed_calls_df = get_executable_procedures(grants_df).selectExpr(
        "role_name", "'call' AS origin", "op AS action"
    )
    allowed_df = allowed_calls_df.unionByName(
        _get_authorized_feed_kinds(grants_df, policy.feed_needs)
    )
    is_procedure = col("action").isin(*policy.objects["procedure"])
    is_feed_kind = col("action").isin(*policy.feed_needs)
    is_known_action = when(expr("origin = 'call'"), is_procedure).otherwise(
        is_feed_kind
    )
    rules = {
        "UNKNOWN_ROLE": "has_usage IS NULL",
        "UNKNOWN_ACTION": ~is_known_action,
        "DENIED": "is_allowed IS NULL",
    }
    roles_df = _get_roles_with_schema_usage(grants_df).withColumn(
        "has_usage", lit(True)
    )
    return (
        requests_df.join(broadcast(roles_df), "role_name", "left")
        .join(
            broadcast(allowed_df.withColumn("is_allowed", lit(True))),
            allowed_df.columns,
            "left",
        )
        .select(
            *requests_df.columns, first_violation(rules, "ALLOWED").alias("decision")
        )
    )


def _get_roles_with_schema_usage(grants_df: DataFrame) -> DataFrame:
    usage_grants_df = grants_df.filter("object_type = 'schema' AND privilege = 'USAGE'")
    return usage_grants_df.select("role_name").distinct()


def _get_authorized_feed_kinds(
    grants_df: DataFrame, requirements: RequiredPrivileges
) -> DataFrame:
    """Return the feed line kinds for which each role has all required privileges."""
    required_df = _build_required_privileges(grants_df.sparkSession, requirements)
    matched_df = required_df.join(
        get_table_privileges(grants_df), ["table_name", "privilege"]
    )
    return (
        matched_df.groupBy("role_name", "action")
        .count()
        .join(required_df.groupBy("action").count(), ["action", "count"])
        .selectExpr("role_name", "'feed' AS origin", "action")
    )


def _build_required_privileges(
    spark: SparkSession, requirements: RequiredPrivileges
) -> DataFrame:
    rows = (
        {"action": action, "privilege": privilege, "table_name": table}
        for action, tables_by_privilege in requirements.items()
        for privilege, tables in tables_by_privilege.items()
        for table in dict.fromkeys(tables)
    )
    return create_literal_df(
        spark, rows, "action string, table_name string, privilege string"
    )
