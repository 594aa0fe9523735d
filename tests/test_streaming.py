"""Test that streaming results do not depend on input file boundaries or where a run fails."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from tallyhouse.sources import schemas
from tallyhouse.sources.warehouse import table_path
from tallyhouse.sql_statements import build_statement
from tallyhouse.streaming.aggregates import (
    latest_stock_job,
    task_table_job,
    weekly_sales_job,
)
from tallyhouse.streaming.alerts import SlowShipmentJob
from tallyhouse.streaming.base import read_streaming_tables
from tallyhouse.streaming.totals import AdSpendJob, VendorSpeedJob
from tests.building import collect_sorted_rows, stopped_before_committing
from tests.comparing import assert_same_rows, run_sql
from tests.task_logs import generate_random_commands, replay


@pytest.fixture
def arriving(spark, data):
    return read_streaming_tables(spark, data.path)


@pytest.fixture
def in_three_runs(data, out):
    """Ingest rows in three batches. The second fails before its commit, then after it on retry."""

    def run(job_factory, inputs):
        for batch_index in range(3):
            for table, rows in inputs:
                data.add(table, *rows[batch_index::3])
            if batch_index == 1:
                with stopped_before_committing("table"):
                    job_factory(out).catch_up()
                with pytest.raises(Exception, match="stopped after the write"):
                    stop_after_batch(job_factory(out)).catch_up()
            result_df = job_factory(out).catch_up()
        return result_df

    return run


def stop_after_batch(job):
    apply_batch = job.apply_batch

    def apply_and_fail(batch_df, label):
        apply_batch(batch_df, label)
        raise InterruptedError("stopped after the write")

    job.apply_batch = apply_and_fail
    return job


def read_tables(folder, *tables):
    return [(table, folder.records(table)) for table in tables]


def assert_matches_sql(result_df, query_name, folder):
    assert_same_rows(result_df, run_sql(build_statement(query_name), folder.path))


def test_weekly_sales(awkward_data, arriving, in_three_runs):
    result_df = in_three_runs(
        lambda out: weekly_sales_job(arriving.sales, out),
        read_tables(awkward_data, schemas.SALES),
    )
    assert_matches_sql(result_df, "stream_weekly_sales", awkward_data)


def test_latest_stock(awkward_data, arriving, in_three_runs):
    result_df = in_three_runs(
        lambda out: latest_stock_job(arriving.snapshots, out),
        read_tables(awkward_data, schemas.SNAPSHOTS),
    )
    assert_matches_sql(result_df, "stream_latest_stock", awkward_data)


def test_ad_spend(awkward_data, arriving, in_three_runs):
    result_df = in_three_runs(
        lambda out: AdSpendJob(arriving.costs, out),
        read_tables(awkward_data, schemas.COSTS),
    )
    assert_matches_sql(result_df, "stream_ad_spend", awkward_data)


def test_slow_shipments(awkward_data, arriving, in_three_runs):
    result_df = in_three_runs(
        lambda out: SlowShipmentJob(arriving.purchases, arriving.shipments, out),
        read_tables(awkward_data, schemas.PURCHASES, schemas.SHIPMENTS),
    )
    assert_matches_sql(result_df, "stream_slow_shipments", awkward_data)


def test_vendor_speed(awkward_data, arriving, in_three_runs):
    result_df = in_three_runs(
        lambda out: VendorSpeedJob(
            arriving.shipments, lambda: awkward_data.tables, out
        ),
        read_tables(awkward_data, schemas.SHIPMENTS),
    )
    assert_matches_sql(result_df, "stream_vendor_rolling_days", awkward_data)


def test_task_table(arriving, in_three_runs):
    commands = generate_random_commands()
    result_df = in_three_runs(
        lambda out: task_table_job(arriving.read(schemas.TASK_COMMANDS), out),
        [(schemas.TASK_COMMANDS, commands + commands[::7])],
    )
    assert collect_sorted_rows(result_df) == replay(commands)[0]


COST = {"cost_date": date(2024, 9, 1), "cost_type": "Marketing", "spend": 2.0}


def test_deduplicates_records_across_partition_folders(spark, data, tmp_path, out):
    data.add(schemas.COSTS, COST)
    duplicated_df = data.tables.costs.withColumn("delivery", F.explode(F.lit([1, 2])))
    duplicated_df.write.parquet(
        table_path(str(tmp_path), schemas.COSTS), partitionBy="delivery"
    )
    totals_df = AdSpendJob(
        read_streaming_tables(spark, str(tmp_path)).costs, out
    ).catch_up()
    assert collect_sorted_rows(totals_df, "record_count", "spend") == [(1, 2.0)]


def test_rejects_file_with_missing_column(data, arriving):
    data.add(schemas.COSTS.without("clicks"), COST)
    with pytest.raises(schemas.SchemaError, match="clicks"):
        arriving.read(schemas.COSTS)


def test_stream_fails_on_new_file_with_missing_column(spark, data, tmp_path, out):
    data.add(schemas.COSTS, COST)
    folder = str(tmp_path / "in box")
    data.tables.costs.write.parquet(table_path(folder, schemas.COSTS))
    job = AdSpendJob(read_streaming_tables(spark, folder, check_later=True).costs, out)
    rows_before = job.catch_up().collect()
    invalid_df = data.tables.costs.withColumn("spend", F.lit(5.0)).drop("clicks")
    invalid_df.write.parquet(table_path(folder, schemas.COSTS), mode="append")
    with pytest.raises(StreamingQueryException, match="lacks the columns clicks"):
        job.catch_up()
    assert len(rows_before) == 1
    assert job.result().collect() == rows_before


def test_late_record_is_deduplicated_against_same_date_only(data, arriving, out):
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(1700)]
    data.add(
        schemas.COSTS,
        *({"cost_date": day} for day in days),
        cost_type="Marketing",
        spend=1.0
    )
    job = AdSpendJob(arriving.costs, out)
    job.catch_up()
    batch_df = data.tables.costs.filter(F.col("cost_date").isin(days[3], days[-1]))
    assert collect_sorted_rows(job.records.near(batch_df), "cost_date") == [
        (days[3],),
        (days[-1],),
    ]


def test_joins_orders_added_while_stream_is_running(data, arriving, out):
    job = VendorSpeedJob(arriving.shipments, lambda: data.tables, out, period_days=1)
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        line_key = {"ordr_item_id": 1}
        data.add(schemas.ORDER_LINES, line_key, fulfillment_vendor_id=7)
        purchase = {
            "purchase_ordr_date": datetime(2024, 9, 2),
            "purchase_ordr_status_id": "COMPL",
        }
        data.add(schemas.PURCHASES, line_key | purchase)
        data.add(schemas.SHIPMENTS, line_key, shipment_date=datetime(2024, 9, 4))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result()) == [(7, date(2024, 9, 4), 1, 2.0)]
