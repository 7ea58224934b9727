"""Streaming results match batch results regardless of batch boundaries, restarts or redelivery."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from maitre import jobs, streaming
from maitre.loads.feed import REJECTED_LINES
from maitre.operators.joins import filter_by_keys
from maitre.procedures import dining_tables
from maitre.procedures.catalog import ADD_ORDER_LINE, ADD_TABLE, CANCEL_RESERVATION
from maitre.runtime.files import get_input_files
from maitre.runtime.limits import MAX_BATCH_BYTES
from maitre.schemas import SCHEMAS, STORED_TABLES
from maitre.sources.warehouse import Warehouse, open_tables
from maitre.streaming.arrivals import iter_stream_sources, read_file_stream
from maitre.streaming.order_totals import ORDER_TOTALS
from maitre.streaming.sessions import ORDER_SESSIONS, build_order_sessions_stream
from maitre.streaming.sink import PublishingStream
from tests.support.plans import get_physical_plan, count_scanned_rows
from tests.support.sequential import SequentialDatabase
from tests.support.tables import (
    to_arrow_table,
    assert_same_tables,
    bag,
    read_tables,
    run_sql,
)


def split_into_batches(
    rows: list[dict], num_batches: int, order_by: str | None = None
) -> list[list[dict]]:
    """Split rows into batches, ordered by ``order_by`` if given, and shuffle within each batch."""
    rng = random.Random(num_batches)
    rows = sorted(rows, key=lambda row: row[order_by] if order_by else rng.random())
    batch_size = -(-len(rows) // num_batches)
    batches = [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]
    return [rng.sample(batch, len(batch)) for batch in batches]


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes rows to a new file in the arrivals directory and returns the directory."""
    arrivals_dir = tmp_path / "arrivals"
    arrivals_dir.mkdir()

    def write_input_file(table: str, rows: list[dict], days_old: int = 0) -> str:
        file_name = f"{len(list(arrivals_dir.iterdir()))}.parquet"
        pq.write_table(to_arrow_table(rows, SCHEMAS[table]), tmp_path / file_name)
        mtime = (datetime.now() - timedelta(days_old)).timestamp()
        os.utime(tmp_path / file_name, (mtime, mtime))
        (tmp_path / file_name).rename(arrivals_dir / file_name)
        return str(arrivals_dir)

    return write_input_file


@pytest.fixture
def crash(monkeypatch):
    """Provide a helper that runs a streaming job and fails it just before or after its next publish."""
    original_publish = Warehouse.publish

    def run_with_failure(job, *job_args, after_publishing: bool) -> None:
        def failing_publish(*args, **kwargs):
            if after_publishing:
                original_publish(*args, **kwargs)
            raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, "publish", failing_publish)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job(*job_args)

    return run_with_failure


@pytest.mark.parametrize(
    ("name", "table", "order"),
    [
        ("stream_order_totals", "order_items", None),
        ("stream_call_traffic", "call_log", None),
        ("stream_order_sessions", "call_log", None),
        ("stream_cancelled_preorders", "call_log", None),
        ("stream_load_clients", "load_feed", "line_id"),
    ],
)
def test_stream_matches_batch_result_after_restarts_and_late_files(
    spark, awkward_dir, output_dir, deliver, crash, name, table, order
):
    job = getattr(jobs, name)
    first, second, third = split_into_batches(read_tables(awkward_dir)[table], 3, order)
    crash(
        job,
        spark,
        awkward_dir,
        output_dir,
        deliver(table, first),
        after_publishing=True,
    )
    crash(
        job,
        spark,
        awkward_dir,
        output_dir,
        deliver(table, second),
        after_publishing=False,
    )
    result_df = job(spark, awkward_dir, output_dir, deliver(table, third, days_old=30))
    reference_sql = (
        Path(streaming.__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
    )
    assert bag(result_df) == bag(run_sql(awkward_dir, reference_sql).to_pylist())


def test_streamed_calls_match_sequential_replay(
    spark, awkward_dir, output_dir, deliver, crash
):
    reference_db = SequentialDatabase(read_tables(awkward_dir))
    expected_outcomes = reference_db.replay()
    first, second = split_into_batches(reference_db.tables["call_log"], 2, "cmd_seq")
    job = jobs.stream_replay_calls
    crash(
        job,
        spark,
        awkward_dir,
        output_dir,
        deliver("call_log", first),
        after_publishing=True,
    )
    deliver("call_log", first)
    deliver("call_log", second, days_old=30)
    outcomes_df = job(
        spark, awkward_dir, output_dir, deliver("call_log", second, days_old=30)
    )
    assert bag(outcomes_df) == bag(expected_outcomes, *outcomes_df.columns)
    assert_same_tables(
        open_tables(spark, output_dir), reference_db.tables, STORED_TABLES
    )


def test_backfill_does_not_shuffle_full_call_rows(
    spark, awkward_dir, output_dir, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        if {"cmd_seq", "table_number", "order_number"} <= set(writer._df.columns):
            plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    outcomes_df = jobs.stream_replay_calls(spark, awkward_dir, output_dir)
    assert plans and not any("Exchange" in plan for plan in plans)
    reference_db = SequentialDatabase(read_tables(awkward_dir))
    assert bag(outcomes_df) == bag(reference_db.replay(), *outcomes_df.columns)
    assert_same_tables(
        open_tables(spark, output_dir), reference_db.tables, STORED_TABLES
    )


def test_procedure_scans_only_its_own_calls(
    spark, awkward_dir, output_dir, deliver, monkeypatch
):
    scanned_row_counts = []
    original_validate = dining_tables.judge_new_tables

    def record_scanned_rows(tables, calls_df):
        scanned_row_counts.append(count_scanned_rows(calls_df))
        return original_validate(tables, calls_df)

    monkeypatch.setattr(dining_tables, "judge_new_tables", record_scanned_rows)
    # Synthetic operation names, none of which is safe to use as a directory name.
    unknown_calls = list(
        enumerate([None, "", "a/b=c", "x" * 300, ADD_TABLE.upper()], 1)
    )
    cancellations = [(cmd_seq, CANCEL_RESERVATION) for cmd_seq in range(10, 200)]
    calls = [
        (0, ADD_TABLE),
        *unknown_calls,
        *cancellations,
        (0, CANCEL_RESERVATION),
        (10, CANCEL_RESERVATION),
    ]
    outcomes_df = jobs.stream_replay_calls(
        spark, awkward_dir, output_dir, deliver("call_log", calls)
    )
    assert bag(outcomes_df, "cmd_seq", "op", "outcome") == bag(
        [
            (0, ADD_TABLE, "OK"),
            *((*call, "UNKNOWN_OP") for call in unknown_calls),
            *((*call, "RESERVATION_NOT_FOUND") for call in cancellations),
        ]
    )
    assert scanned_row_counts == [1]


def test_client_stream_assigns_unused_ids_and_stores_rejected_lines(
    spark, awkward_dir, output_dir
):
    source_tables = read_tables(awkward_dir)
    inserted_count = jobs.stream_load_clients(spark, awkward_dir, output_dir).count()
    tables = open_tables(spark, output_dir)
    assert (
        len(bag(tables["restaurant_client"], "id"))
        == len(source_tables["restaurant_client"]) + inserted_count
    )
    invalid_lines = [
        line
        for line in source_tables["load_feed"]
        if line["kind"] == "client"
        and (line["client_code"] is None or len(line["client_code"].rstrip(" ")) > 20)
    ]
    assert invalid_lines and bag(tables[REJECTED_LINES], "line_id") == bag(
        invalid_lines, "line_id"
    )


def test_late_call_merges_two_sessions_in_running_stream(spark, output_dir, deliver):
    def make_calls(*minutes: int) -> list[dict]:
        timestamps = [datetime(2024, 5, 1, 19, minute) for minute in minutes]
        return [
            {"op": ADD_ORDER_LINE, "order_number": "tab", "sent_at": sent_at}
            for sent_at in timestamps
        ]

    calls_df = read_file_stream(
        spark, deliver("call_log", make_calls(0, 30, 46)), "call_log"
    )
    query = build_order_sessions_stream(
        calls_df, Warehouse(spark, None, output_dir)
    ).start("1 second")
    try:
        query.processAllAvailable()
        assert open_tables(spark, output_dir)[ORDER_SESSIONS].count() == 3
        deliver("call_log", make_calls(15))
        query.processAllAvailable()
        assert bag(open_tables(spark, output_dir)[ORDER_SESSIONS], "calls") == bag(
            [(3,), (1,)]
        )
    finally:
        query.stop()


def collect_backfill_batches(
    warehouse: Warehouse, order_by: str | None
) -> list[list[int]]:
    batches = []

    def record_batch(_, batch_df) -> None:
        batches.append(
            sorted(row.cmd_seq for row in batch_df.select("cmd_seq").collect())
        )

    for calls_df in iter_stream_sources(warehouse, "call_log", None, order_by):
        PublishingStream("noting", calls_df, warehouse, record_batch).catch_up()
    return batches


def test_backfill_delivers_rows_exactly_once_in_ordered_batches(
    spark, sample_dir, output_dir
):
    batches = collect_backfill_batches(
        Warehouse(spark, sample_dir, output_dir), "cmd_seq"
    )
    expected = sorted(call["cmd_seq"] for call in read_tables(sample_dir)["call_log"])
    assert len(batches) == 3 and all(batches)
    assert [cmd_seq for batch in batches for cmd_seq in batch] == expected
    assert (
        collect_backfill_batches(Warehouse(spark, sample_dir, output_dir), "cmd_seq")
        == []
    )


@pytest.mark.parametrize(("files", "is_copied"), [(1, True), (6, False)])
def test_backfill_skips_staging_copy_for_table_with_many_files(
    spark, tmp_path, files, is_copied
):
    spark.range(0, 60, 1, files).toDF("cmd_seq").write.parquet(
        str(tmp_path / "call_log.parquet")
    )
    batches = collect_backfill_batches(
        Warehouse(spark, str(tmp_path), str(tmp_path / "output")), None
    )
    assert len(batches) >= 3
    assert sorted(cmd_seq for batch in batches for cmd_seq in batch) == list(range(60))
    assert (tmp_path / "output" / "_backfill").exists() == is_copied


@pytest.mark.parametrize("order", [None, "cmd_seq"])
def test_backfill_batch_count_scales_with_table_size(spark, configure, tmp_path, order):
    configure({MAX_BATCH_BYTES.setting: 10_000})
    batch_counts = []
    for num_rows in (4_000, 8_000):
        calls_df = spark.range(0, num_rows, 1, 1).selectExpr("xxhash64(id) AS cmd_seq")
        calls_df.write.parquet(str(tmp_path / str(num_rows) / "call_log.parquet"))
        batches = collect_backfill_batches(
            Warehouse(spark, str(tmp_path / str(num_rows))), order
        )
        assert sum(map(len, batches)) == num_rows
        batch_counts.append(len(batches))
    assert batch_counts == [4, 7]


def test_ordered_backfill_resumes_from_failed_batch(spark, sample_dir, output_dir):
    def fail_on_second_batch(tables, batch_df) -> None:
        if "seen" in tables:
            raise InterruptedError("stopped by the test")
        tables.put("seen", batch_df)

    warehouse = Warehouse(spark, sample_dir, output_dir)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        for calls_df in iter_stream_sources(warehouse, "call_log", None, "cmd_seq"):
            PublishingStream(
                "noting", calls_df, warehouse, fail_on_second_batch
            ).catch_up()
    second, third = collect_backfill_batches(
        Warehouse(spark, sample_dir, output_dir), "cmd_seq"
    )
    expected = sorted(call["cmd_seq"] for call in read_tables(sample_dir)["call_log"])
    assert second + third == expected[warehouse["seen"].count() :]


def test_small_batch_scans_and_rewrites_only_affected_files(
    spark, frame, configure, output_dir, deliver
):
    configure({"spark.sql.files.maxPartitionBytes": 20_000})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    job = jobs.stream_order_totals
    totals_df = job(
        spark, output_dir, output_dir, deliver("order_items", zip(range(8_000)))
    )
    assert len(original_files := get_input_files(totals_df)) == 8
    assert (
        count_scanned_rows(filter_by_keys(totals_df, frame([(5,)], "order_id bigint")))
        < 1_500
    )
    assert (
        count_scanned_rows(
            filter_by_keys(totals_df, frame([(5,), (7_999,)], "order_id bigint"))
        )
        < 3_000
    )

    job(spark, output_dir, output_dir, deliver("order_items", [(5,)]))
    totals_df = open_tables(spark, output_dir)[ORDER_TOTALS]
    assert set(original_files) - set(get_input_files(totals_df)) == {original_files[0]}
    assert bag(totals_df, "line_count") == {(1,): 7_999, (2,): 1}


def test_stream_does_not_modify_session_config(
    spark, awkward_dir, output_dir, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(
            spark.conf, "set", lambda *setting: pytest.fail(f"{setting} was set")
        )
        jobs.stream_call_traffic(spark, awkward_dir, output_dir)
    assert len(list(Path(output_dir).glob("_streams/*/state/0/[0-9]*"))) == 4


@pytest.mark.parametrize(
    "name", [name for name in jobs.__all__ if name.startswith("stream_")]
)
def test_empty_input_directory_returns_empty_result(
    spark, awkward_dir, output_dir, tmp_path, name
):
    (tmp_path / "empty").mkdir()
    assert getattr(jobs, name)(
        spark, awkward_dir, output_dir, str(tmp_path / "empty")
    ).isEmpty()
