"""Tests for the two modelling studies. Ensembles are small unless a test needs their full size."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallyhouse.plans.modelling import shop
from tallyhouse.sources.schemas import HOUSING_BLOCKS, SHOP_DAYS
from tallyhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def sample(spark, sample_data):
    return Warehouse.in_folder(spark, str(sample_data / "sf0.01"))


def r2(y_true, y_pred):
    return 1 - ((y_true - y_pred) ** 2).sum() / ((y_true - y_true.mean()) ** 2).sum()


def get_top_two_features(study):
    importances = (
        study.table("importances").read().toPandas().set_index("feature").importance
    )
    assert importances.sum() == pytest.approx(1)
    return set(importances.nlargest(2).index)


@pytest.mark.parametrize(
    "spend", ["marketing_spend_per_day", "100.0D", "2 * average_order_value"]
)
def test_linear_fit_matches_least_squares_even_with_collinear_features(sample, spend):
    shop_days_df = sample.shop_days.withColumn("marketing_spend_per_day", F.expr(spend))
    training_df = shop.derive_features(shop_days_df).select(
        *shop.REVENUE_PROBLEM.features, F.lit(1), "daily_revenue"
    )
    matrix = training_df.dropna().toPandas().to_numpy()
    features, revenue = matrix[:, :-1], matrix[:, -1]
    expected_coefs = np.linalg.lstsq(features, revenue)[0]
    fitted_pdf = shop.fit_linear_coefficients(shop_days_df).toPandas()
    assert set(fitted_pdf.usable_rows) == {len(revenue)}
    assert features @ fitted_pdf.coefficient.to_numpy() == pytest.approx(
        features @ expected_coefs, abs=1e-3
    )
