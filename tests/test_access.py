"""Tests for the default grant policy and custom policy overrides."""

from collections import Counter

from maitre import jobs
from maitre.access.policy import (
    ADMIN,
    ALL,
    GRANTS,
    MANAGER,
    RESTAURANT_POLICY,
    WAITER,
    Grant,
)
from maitre.access.privileges import expand_grants
from maitre.procedures import catalog
from maitre.schemas import STORED_TABLES
from maitre.sources.warehouse import open_tables
from tests.support.sequential import SequentialDatabase
from tests.support.tables import assert_same_tables, bag, read_tables, collect_rows


def test_expand_grants_removes_duplicates(spark):
    privileges = collect_rows(
        expand_grants(spark, RESTAURANT_POLICY._replace(grants=GRANTS * 2))
    )
    counts_by_type = Counter(row["object_type"] for row in privileges)
    assert counts_by_type == {"schema": 3, "table": 74, "sequence": 4, "procedure": 13}


def test_adding_missing_grant_closes_only_privilege_gap(spark, sample_dir):
    gaps_df = jobs.procedure_privilege_gaps(spark, sample_dir).filter("is_gap")
    expected = [(MANAGER, catalog.LINK_INGREDIENT, "menu_ingredient", "INSERT")]
    assert bag(gaps_df.drop("is_gap", "calls")) == bag(expected)
    grant = Grant([MANAGER], ["INSERT"], "table", ["menu_ingredient"])
    updated_policy = RESTAURANT_POLICY._replace(grants=[*GRANTS, grant])
    assert (
        jobs.procedure_privilege_gaps(spark, sample_dir, updated_policy)
        .filter("is_gap")
        .isEmpty()
    )


def test_read_only_role_cannot_modify_tables(spark, awkward_dir, output_dir):
    grants = [
        Grant([ADMIN, MANAGER, WAITER], ["USAGE"], "schema", ALL),
        Grant([ADMIN, MANAGER, WAITER, "ADMIN"], ["EXECUTE"], "procedure", ALL),
        Grant([ADMIN], ["INSERT", "UPDATE", "DELETE"], "table", ALL),
        Grant([ADMIN, MANAGER], ["SELECT"], "table", ALL),
    ]
    policy = RESTAURANT_POLICY._replace(grants=grants)
    outcomes = collect_rows(
        jobs.replay_authorized_calls(spark, awkward_dir, output_dir, policy)
    )

    source_tables = read_tables(awkward_dir)
    role_by_seq = {
        call["cmd_seq"]: call["role_name"] for call in source_tables["call_log"]
    }
    admin_calls = [
        call for call in source_tables["call_log"] if call["role_name"] == ADMIN
    ]
    reference_db = SequentialDatabase(source_tables | {"call_log": admin_calls})
    admin_outcomes = [row for row in outcomes if role_by_seq[row["cmd_seq"]] == ADMIN]
    assert bag(admin_outcomes) == bag(reference_db.replay(), *outcomes[0])
    assert_same_tables(
        open_tables(spark, output_dir), reference_db.tables, STORED_TABLES
    )

    denied = [row for row in outcomes if row["outcome"].endswith("_DENIED")]
    assert {(role_by_seq[row["cmd_seq"]], row["outcome"]) for row in denied} == {
        (MANAGER, "INSERT_DENIED"),
        (MANAGER, "UPDATE_DENIED"),
        (MANAGER, "DELETE_DENIED"),
        (WAITER, "SELECT_DENIED"),
        ("ADMIN", "EXECUTE_DENIED"),
        (None, "EXECUTE_DENIED"),
    }
