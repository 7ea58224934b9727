"""Tests for the command-line interface."""

from datetime import datetime

from maitre import cli, jobs
from maitre.sources.warehouse import open_tables
from tests.support.tables import bag


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in jobs.__all__)


def test_options_are_passed_to_job(spark, sample_dir, output_dir, tmp_path):
    result_dir = str(tmp_path / "result")
    options = [
        "--output-dir",
        output_dir,
        "--run-time",
        "2030-01-02 03:04",
        "--save",
        result_dir,
    ]
    cli.main(["open_orders", sample_dir, *options])
    new_orders_df = spark.read.parquet(result_dir).filter("outcome = 'OK'")
    assert set(bag(new_orders_df, "order_time")) == {(datetime(2030, 1, 2, 3, 4),)}
    stored_orders_df = open_tables(spark, output_dir)["restaurant_order"]
    assert (
        stored_orders_df.filter("year(order_time) = 2030").count()
        == new_orders_df.count()
    )


def test_prints_result_to_stdout(spark, sample_dir, capsys):
    cli.main(["best_selling_dishes", sample_dir, "--top", "1", "--show", "2"])
    assert "position" in capsys.readouterr().out
