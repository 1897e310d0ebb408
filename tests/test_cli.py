"""End-to-end tests for the CLI commands, following the README workflow."""

import csv

from orderloom.cli import main
from orderloom.plans.dashboard import Dashboard
from orderloom.streaming.live_metrics import LiveAlarms
from orderloom.streaming.live_sales import HourlySales
from tests.support.rows import add_file, make_metric_point


def test_pipeline_processes_synthetic_orders_end_to_end(spark, tmp_path, capsys):
    def run_cli(command, *extra_args):
        main([*command.replace("~", str(tmp_path)).split(), *extra_args])

    run_cli("generate ~/feed --count 250 --as-of 2025-01-10")
    run_cli("publish ~/feed ~/messages ~/customers")
    assert "published=250, refused=0" in capsys.readouterr().out
    run_cli("stream ~/messages ~/stream ~/stream-checkpoint --format messages")
    run_cli("batch ~/stream/arrays ~/batch --database chain")
    run_cli("compact ~/stream/arrays ~/compacted")
    run_cli("crawl ~/compacted/kind=objects chain raw_orders")
    count_sql = "SELECT count(*) n FROM chain.processed_orders JOIN chain.raw_orders USING (order_id)"
    run_cli("sql", count_sql, f"{tmp_path}/results")
    with next(tmp_path.glob("results/*/*.csv")).open() as result_file:
        assert list(csv.DictReader(result_file)) == [{"n": "250"}]

    run_cli("dashboard ~/feed ~/dashboard")
    charts = (
        Dashboard(spark, f"{tmp_path}/dashboard").charts().filter("chart = 'segment'")
    )
    run_cli("live ~/feed ~/hourly ~/hourly-checkpoint hourly-sales")
    for aggregates in (charts, HourlySales(spark, f"{tmp_path}/hourly").read()):
        assert sum(row.order_count for row in aggregates.collect()) == 250


def test_alarms_command_uses_default_rules(spark, tmp_path):
    points = [make_metric_point(minute, 11, function="producer") for minute in (0, 5)]
    add_file(tmp_path / "points", "metric_points", points)
    main(
        [
            "alarms",
            *[f"{tmp_path}/{name}" for name in ("points", "alarms", "checkpoint")],
        ]
    )
    transitions = (
        LiveAlarms(spark, f"{tmp_path}/alarms").read().orderBy("period_start").collect()
    )
    assert [transition.state for transition in transitions] == ["OK", "ALARM"]


def test_query_command_runs_query_by_name(spark, sample_dir, tmp_path):
    main(["query", sample_dir, "top_products", "--output", f"{tmp_path}/top"])
    assert spark.read.parquet(f"{tmp_path}/top").count() == 10
