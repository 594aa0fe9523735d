"""Tests for batched alert runs: shared table scans and broadcast size limits."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from tallyhouse.plans.alerts.register import AlertRegister
from tallyhouse.plans.fulfillment.report import compute_source_performance
from tallyhouse.plans.fulfillment.vendors import find_slowing_vendors
from tallyhouse.plans.sales.catalog import find_low_stock
from tallyhouse.session import broadcasts_up_to
from tallyhouse.sources.schemas import (
    ORDER_LINES,
    PRODUCTS,
    SALES,
    SHIPMENTS,
    SNAPSHOTS,
)

RUN_DATES = [date(2024, 9, 17), date(2024, 10, 1)]
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_runs_share_scans_and_cap_broadcast_threshold(spark, data, out, monkeypatch):
    line_key = {"ordr_id": 1, "ordr_item_id": 1}
    timestamp = datetime(2024, 9, 10)
    data.add(
        ORDER_LINES,
        line_key,
        sale_date=timestamp,
        ordr_type_id="ordr",
        ordr_item_status_id="SHIPD",
    )
    data.add(SHIPMENTS, line_key, create_date=timestamp, shipment_date=timestamp)
    original_write = DataFrameWriter.parquet
    thresholds = []
    shipment_scans = []

    def record_and_write(writer, path):
        files = writer._df.inputFiles()
        if any(data.path in file for file in files):
            thresholds.append(spark.conf.get(BROADCAST_THRESHOLD_KEY))
        shipment_scans.append(any(SHIPMENTS.name in file for file in files))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    AlertRegister(spark, out).run(data.tables, RUN_DATES)
    assert set(thresholds) == {str(1 << 20)}
    assert sum(shipment_scans) == 3


@pytest.mark.parametrize(
    "limit, lowered", [("10MB", "2048"), ("1k", "1k"), ("-1", "-1")]
)
def test_broadcast_threshold_is_never_raised_and_is_restored(
    spark, with_settings, limit, lowered
):
    with_settings({BROADCAST_THRESHOLD_KEY: limit})
    with pytest.raises(InterruptedError), broadcasts_up_to(spark, 2048):
        assert spark.conf.get(BROADCAST_THRESHOLD_KEY) == lowered
        raise InterruptedError
    assert spark.conf.get(BROADCAST_THRESHOLD_KEY) == limit
