"""Predefined queries for the two regression studies and their individual steps."""

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.plans.modelling import shop
from tallyhouse.sources.scratch import make_scratch_path
from tallyhouse.sources.warehouse import Source, Warehouse


def _read_shop_days(spark: SparkSession, source: Source) -> DataFrame:
    return Warehouse.at(spark, source).shop_days


def _read_housing_blocks(spark: SparkSession, source: Source) -> DataFrame:
    return Warehouse.at(spark, source).housing_blocks


def _columns_except(rows: DataFrame, *excluded: str) -> list[str]:
    return [name for name in rows.columns if name not in ("row_id", *excluded)]


def shop_revenue_study(spark: SparkSession, source: Source) -> DataFrame:
    """Run the shop revenue study and return the test set scores of its five models."""
    findings = shop.run_study(
        _read_shop_days(spark, source), make_scratch_path(spark, "shop-study")
    )
    return findings.table("scores").read()


def shop_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily shop records with labour cost, profit and conversion rate added."""
    return shop.derive_features(_read_shop_days(spark, source))


def shop_linear_model(spark: SparkSession, source: Source) -> DataFrame:
    """Return the least-squares coefficients of daily revenue on the five model features."""
    return shop.fit_linear_coefficients(_read_shop_days(spark, source))


def shop_marketing_whatif(spark: SparkSession, source: Source) -> DataFrame:
    """Predict revenue for marketing spend changes from -50% to +245%."""
    shop_days = _read_shop_days(spark, source)
    return shop.simulate_marketing_response(shop_days, shop.fit_forest(shop_days))


def shop_boosting_stages(spark: SparkSession, source: Source) -> DataFrame:
    """Return training and test RMSE for each of the boosted revenue model's 100 stages."""
    return shop.compute_boosting_errors(_read_shop_days(spark, source))
