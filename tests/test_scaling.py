"""Test the query plan properties that determine whether a job scales on a large cluster."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse.operators.hot_keys import find_hot_keys
from tallyhouse.operators.joins import EVEN_KEYS_SETTING, fan_out_join, skew_join
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.sources import schemas
from tests.building import collect_sorted_rows


@pytest.fixture(autouse=True)
def as_if_large(with_settings):
    """Simulate large inputs by disabling auto-broadcast and lowering the AQE skew thresholds."""
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.fixture
def executed_plan(capsys):
    def get_executed_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.fixture
def hot_rows(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(150_000, numPartitions=8).select(
        key.alias("key"), F.rand(1).alias("amount")
    )


def test_detects_hot_key(hot_rows):
    assert collect_sorted_rows(find_hot_keys(hot_rows, ["key"])) == [(0,)]


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    hot_rows, executed_plan
):
    lookup_df = hot_rows.groupBy("key").count()

    def get_aggregation_plan(joined_df):
        return executed_plan(joined_df.groupBy("key").sum("amount", "count"))

    assert "skew=true" not in get_aggregation_plan(
        hot_rows.join(lookup_df, "key", "left")
    )
    assert "skew=true" in get_aggregation_plan(
        skew_join(hot_rows, lookup_df, "key", "left")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_bucketed_join_avoids_shuffle_when_key_is_declared_unskewed(
    spark, executed_plan, how
):
    session = spark.newSession()
    tables = []
    for name, step in (("line", 2), ("shipment", 3)):
        df = session.range(0, 60, step, 1).selectExpr(
            "nullif(id, 0) AS key", f"id AS {name}"
        )
        df.write.bucketBy(4, "key").saveAsTable(f"{name}_{how}")
        tables.append(session.table(f"{name}_{how}").hint("merge"))

    skew_safe_df = skew_join(*tables, "key", how)
    assert "Exchange" in executed_plan(skew_safe_df)
    session.conf.set(EVEN_KEYS_SETTING, "other, key")
    bucketed_df = skew_join(*tables, "key", how)
    assert "Exchange" not in executed_plan(bucketed_df)
    assert bucketed_df.columns == skew_safe_df.columns
    assert sorted(bucketed_df.collect(), key=str) == sorted(
        skew_safe_df.collect(), key=str
    )


def test_fan_out_join_splits_hot_key_on_right_side(spark, hot_rows, executed_plan):
    joined_df = fan_out_join(spark.range(2000).toDF("key"), hot_rows, "key")
    assert "skew=true" in executed_plan(joined_df.agg(F.sum("amount")))


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, hot_rows):
    numbered_df = with_row_number(hot_rows.repartition(5), ["key", "amount"], "number")
    rows_before = numbered_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(numbered_df.collect()) == sorted(rows_before)
    assert sorted(row.number for row in rows_before) == list(
        range(1, len(rows_before) + 1)
    )


@pytest.mark.parametrize(
    "name",
    [
        "sales_report_actuals",
        "sales_report_marketing",
        "fulfillment_report",
    ],
)
def test_plans_have_no_cross_joins_collect_aggregates_or_python_udfs(
    awkward_data, executed_plan, name
):
    plan = executed_plan(awkward_data.query(name))
    assert not re.search("Cartesian|NestedLoop|collect_(list|set)|EvalPython", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(awkward_data, executed_plan):
    plan = executed_plan(awkward_data.query("sales_report_marketing"))
    assert "GreaterThanOrEqual(cost_date,2021-04-01)" in plan
    assert "EqualTo(cost_type,Marketing)" in plan
    assert "item_revenue_net" not in plan


def test_best_sellers_applies_window_group_limit_before_shuffle(
    awkward_data, executed_plan
):
    plan = executed_plan(awkward_data.query("best_sellers"))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


@pytest.mark.parametrize("name", ["sales_report", "sales_report_actuals"])
def test_report_scans_sales_twice_and_hashes_product_keys_once(
    awkward_data, capsys, monkeypatch, name
):
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    awkward_data.query(name).explain()
    plans = capsys.readouterr().out
    assert plans.count(f"{schemas.SALES.name}.parquet") == 2
    assert plans.count(f"{schemas.PRODUCTS.name}.parquet") == 1
    assert sum("sha2(" in line for line in plans.splitlines()) == 1


@pytest.fixture
def rows_aggregated(spark, monkeypatch):
    """Run a job and return its rows and the total input row count of ``groupBy`` and ``distinct``."""
    df_class, row_counts = type(spark.range(0)), []

    def track_input_rows(method):
        return lambda df, *keys: row_counts.append(df.count()) or method(df, *keys)

    def run(job):
        row_counts.clear()
        return job().collect(), sum(row_counts)

    for name in ("groupBy", "distinct"):
        monkeypatch.setattr(df_class, name, track_input_rows(getattr(df_class, name)))
    return run


@pytest.mark.parametrize(
    "name",
    [
        "fulfillment_report",
        "vendor_degradation_alerts",
        "routing_cost_benefit",
    ],
)
def test_rows_outside_lookback_window_are_filtered_before_aggregation(
    data, rows_aggregated, name
):
    def add_orders(order_ids, timestamp):
        keys = [
            {"ordr_id": order_id, "ordr_item_id": order_id} for order_id in order_ids
        ]
        line_defaults = dict(
            ordr_type_id="ordr", ordr_item_status_id="SHIPD", fulfillment_vendor_id=1
        )
        completed_status = dict(
            purchase_ordr_status_id="COMPL", purchase_ordr_item_status_id="COMPL"
        )
        data.add(
            schemas.ORDER_LINES,
            *keys,
            sale_date=timestamp,
            variant_id=1,
            **line_defaults,
        )
        data.add(
            schemas.PURCHASES, *keys, purchase_ordr_date=timestamp, **completed_status
        )
        data.add(
            schemas.SHIPMENTS,
            *keys,
            variant_id=1,
            create_date=timestamp,
            shipment_date=timestamp,
        )

    data.add(schemas.VARIANTS, {"variant_id": 1, "vendor_id": 1})
    data.add(schemas.SUPPLIER_SETTINGS, {"item_id": 1, "supplier_id": 1})
    add_orders(range(20_000, 21_000), datetime(2024, 9, 10))
    baseline = rows_aggregated(lambda: data.query(name))
    add_orders(range(20_000), datetime(2022, 9, 10))
    assert rows_aggregated(lambda: data.query(name)) == (
        baseline[0],
        pytest.approx(baseline[1], rel=0.01),
    )
