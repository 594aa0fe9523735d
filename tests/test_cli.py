"""Tests for the CLI commands, run in-process with the test SparkSession."""

import csv
import shlex
from datetime import date, datetime
from pathlib import Path

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.cli import build_parser
from tallyhouse.plans.dashboard.star import STAR_TABLES
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.schemas import SALES, SHOP_DAYS, TASK_COMMANDS
from tallyhouse.sources.stored import StoredTable
from tests.building import DataFolder, collect_sorted_rows
from tests.task_logs import generate_random_commands, replay


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        args = build_parser().parse_args(shlex.split(command))
        args.run(spark, args)
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def small(sample_data):
    return sample_data / "sf0.001"


def test_help_lists_commands():
    assert "sales-report" in build_parser().format_help()


def test_every_builtin_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []


@pytest.mark.parametrize(
    "line",
    [
        "sales-report --start-date 2024-02-01 --run-date 2024-01-01",
        "lead-times --majority-pct 600",
        "fulfillment-report --days 0",
    ],
)
def test_rejects_invalid_arguments_before_writing_output(run, small, out, line):
    with pytest.raises(ValueError):
        run(f"{line} --data {small} --output {out}")
    assert not Path(out).exists()


def test_sales_report_applies_date_range_and_registers_view(spark, run, small, out):
    date_args = (
        "--start-date 2024-03-01 --run-date 2024-04-01 --partition-by year_month"
    )
    output_dir = run(
        f"sales-report --data {small} --output {out} --view march_report {date_args}"
    )
    assert set(collect_sorted_rows(spark.read.parquet(output_dir), "year_month")) == {
        ("2024-03",)
    }
    assert Path(output_dir, "year_month=2024-03").is_dir()
    assert spark.table("march_report").count() == spark.read.parquet(output_dir).count()


def test_lead_times_are_published_and_merged(spark, run, small, out):
    common_args = f"--data {small} --run-time 2024-10-01"
    run(
        f"lead-times {common_args} --output {out}/runs --minimum-rows 5 --out-of-stock-buffer 500"
    )
    output_dir = run(
        f"merge-lead-times {common_args} --recommendations {out}/runs --folder {out}/store"
    )
    settings_df = spark.read.parquet(output_dir).filter(
        "out_of_stock_min_days_until_shipment >= 500"
    )
    assert set(collect_sorted_rows(settings_df, "outcome")) == {("updated",)}


def test_fulfillment_report_applies_lookback_and_supersedes_old_version(
    spark, run, small, out
):
    command = f"fulfillment-report --data {small} --output {out} --run-time 2024-10-01"
    month_dir = run(command)
    day_dir = run(f"{command} --days 1")
    assert spark.read.parquet(day_dir).count() < spark.read.parquet(month_dir).count()
    assert run(f"superseded {out}") == month_dir


def test_dashboard_commands_read_star_schema(spark, run, tmp_path, out):
    star = DataFolder(spark, tmp_path / "star", STAR_TABLES.values())
    star.add(
        STAR_TABLES["sales"], {"order_date": datetime(2024, 5, 2), "sales_amount": 3.0}
    )
    forecast_path = tmp_path / "forecast.csv"
    forecast_path.write_text("calendar_year,month_number,forecast_amount\n2024,5,6\n")
    common_args = f"--data {star.path} --output {out}"
    extract_dir = run(
        f"dashboard-extract {common_args} --first 2024-01-01 --last 2024-12-31"
    )
    comparison_dir = run(
        f"forecast-vs-sales {common_args} --forecast {forecast_path} --years 2024 2024"
    )
    assert collect_sorted_rows(spark.read.parquet(extract_dir), "sales_amount") == [
        (3.0,)
    ]
    assert collect_sorted_rows(spark.read.parquet(comparison_dir), "attainment") == [
        (0.5,)
    ]


def test_quote_shop_uses_model_trained_from_plain_csv(spark, run, small, tmp_path, out):
    shop_days_df = spark.read.parquet(str(small / "shop_days.parquet")).drop("row_id")
    path = tmp_path / "days.csv"
    with path.open("w", newline="") as file:
        header = map(str.title, SHOP_DAYS.without("row_id").columns)
        csv.writer(file).writerows([header, *shop_days_df.collect()])
    quote_command = (
        f"quote-shop --study {out} --number-of-customers-per-day 250 --average-order-value 6 "
        "--marketing-spend-per-day 100 --location-foot-traffic 500 --conversion-rate 0.05"
    )
    with pytest.raises(SystemExit, match="no model"):
        run(quote_command)
    assert "deep_boosting" in run(f"shop-study --csv {path} --study {out} --trees 2")
    assert "new" in run(quote_command)


def test_batch_and_streaming_task_commands_match_replay(spark, run, data, out):
    commands = generate_random_commands()
    data.add(TASK_COMMANDS, *commands)
    run(f"task-session --data {data.path} --folder {out}/file --session first")
    tasks_df = spark.read.parquet(
        run(f"task-list --folder {out}/file --output {out}/list")
    )
    run(f"stream-tasks --data {data.path} --folder {out}/live")
    assert collect_sorted_rows(tasks_df.drop("task_number")) == replay(commands)[0]
    assert (
        collect_sorted_rows(StoredTable(spark, f"{out}/live/table").read())
        == replay(commands)[0]
    )


def test_query_accepts_run_date_and_catalog_tables(spark, run, data, out):
    order_dates = [date(2025, 3, 3), date(2025, 3, 10)]
    data.add(SALES, *({"order_purchased_on": day} for day in order_dates))
    data.tables.sales.createOrReplaceTempView("lines")
    source_args = f"--catalog default --table {SALES.name}=lines"
    output_dir = run(
        f"query weekly_sales_trend {source_args} --run-date 2025-03-10 --output {out}"
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir), "week_start") == [
        (order_dates[0],)
    ]


def test_house_study_reads_multiline_csv_values(spark, run, small, out):
    blocks_df = spark.read.parquet(f"{small}/housing_blocks.parquet")
    write_csv(blocks_df.replace("NEAR BAY", "NEAR\nBAY"), f"{out}/csv")
    assert "test" in run(f"house-study --csv {out}/csv --study {out}/study --trees 2")
    assert (
        StoredTable(spark, f"{out}/study/row_counts").read().first().input_rows
        == blocks_df.count()
    )


@pytest.mark.parametrize(
    "line, table",
    [
        ("refresh-sales --until 2024-01-01", "report"),
        ("load-sales --load-id first", "accepted"),
        (
            "backfill-lead-times --first 2024-09-16 --last 2024-09-23 --minimum-rows 5",
            "",
        ),
        ("raise-alerts --run-date 2024-10-01", "register"),
        ("stream-weekly-sales", "table"),
        ("stream-ad-spend", "table"),
        ("stream-latest-stock", "table"),
        ("stream-slow-shipments", "table"),
        ("stream-vendor-speed", "table"),
    ],
)
def test_command_is_idempotent(spark, run, small, out, line, table):
    def run_and_collect() -> list[tuple]:
        run(f"{line} --data {small} --folder {out}")
        return collect_sorted_rows(spark.read.parquet(run(f"compact {out}/{table}")))

    first_run_rows = run_and_collect()
    assert first_run_rows
    assert run_and_collect() == first_run_rows
