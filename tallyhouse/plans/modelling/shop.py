"""Analyse the drivers of a coffee shop's daily revenue and evaluate models that predict it."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.unions import union_by_name
from tallyhouse.plans.modelling import models
from tallyhouse.plans.modelling.examples import Problem, labelled, task_count
from tallyhouse.plans.modelling.findings import Findings
from tallyhouse.plans.modelling.models import FULL_SIZE, ModelSizes
from tallyhouse.sources.literals import create_literal_df

# Daily cost per employee: eight hours at 10 an hour.
DAILY_WAGE = 80

# Profit is derived from revenue, so it is excluded from the features to avoid target leakage.
REVENUE_PROBLEM = Problem(
    features=(
        "number_of_customers_per_day",
        "average_order_value",
        "marketing_spend_per_day",
        "location_foot_traffic",
        "conversion_rate",
    ),
    label="daily_revenue",
    test_share=0.2,
)

SPEND_CHANGES_PCT = range(-50, 250, 5)


def derive_features(shop_days: DataFrame) -> DataFrame:
    """Add labour cost, profit and conversion rate. Foot traffic is measured per hour."""
    labor_cost = F.col("number_of_employees").cast("bigint") * DAILY_WAGE
    daily_traffic = F.col("operating_hours_per_day").cast("bigint") * F.col(
        "location_foot_traffic"
    )
    return shop_days.withColumns(
        {
            "labor_spend_per_day": labor_cost,
            "profit_per_day": F.col("daily_revenue")
            - labor_cost
            - F.col("marketing_spend_per_day"),
            "conversion_rate": F.try_divide(
                "number_of_customers_per_day", daily_traffic
            ),
        }
    )


def prepare_examples(shop_days: DataFrame) -> DataFrame:
    """Return all daily records with their features, ``kind`` and train/test assignment."""
    return REVENUE_PROBLEM.examples(derive_features(shop_days))


def candidates(sizes: ModelSizes = FULL_SIZE) -> dict[str, Estimator]:
    """Return the five candidate estimators, keyed by name."""
    return {
        "linear": models.least_squares(),
        "decision_tree": models.single_tree(depth=10),
        "random_forest": models.forest(sizes),
        "gradient_boosting": models.boosting(sizes.trees, depth=3, rate=0.1),
        "deep_boosting": models.boosting(sizes.trees, depth=6, rate=0.3),
    }


def fit_forest(shop_days: DataFrame, sizes: ModelSizes = FULL_SIZE) -> Model | None:
    """Fit only the study's random forest on the training set."""
    return models.fit(
        REVENUE_PROBLEM.training_rows(prepare_examples(shop_days)), models.forest(sizes)
    )


def run_study(
    shop_days: DataFrame, output_path: str, sizes: ModelSizes = FULL_SIZE
) -> Findings:
    """Profile the data, evaluate all models on the same test set, and save the random forest."""
    spark = shop_days.sparkSession
    examples = prepare_examples(shop_days)
    findings = Findings(spark, output_path)
    estimators = candidates(sizes)
    train_df = REVENUE_PROBLEM.training_rows(examples)
    results = run_concurrently(
        spark,
        **{
            name: partial(models.fit, train_df, estimator)
            for name, estimator in estimators.items()
        },
        **findings.exploration_jobs(
            REVENUE_PROBLEM, shop_days, derive_features(shop_days), examples
        ),
    )
    fitted_models = {name: results[name] for name in estimators}
    forest = fitted_models["random_forest"]
    findings.model.save(forest)
    findings.table("importances").replace(
        models.importances(spark, REVENUE_PROBLEM, forest)
    )
    findings.table("scores").replace(
        _evaluate_models(labelled(examples), fitted_models)
    )
    return findings


def _evaluate_models(
    labelled_df: DataFrame, fitted_models: dict[str, Model | None]
) -> DataFrame:
    scores = (
        F.struct(
            F.lit(name).alias("model"),
            models.r2(REVENUE_PROBLEM.label, name).alias("r2"),
        )
        for name in fitted_models
    )
    usable_row_count = F.lit(labelled_df.count()).cast("bigint").alias("usable_rows")
    return (
        models.predict(REVENUE_PROBLEM, labelled_df.filter("held_out"), **fitted_models)
        .agg(F.count("*").alias("test_rows"), F.array(*scores).alias("scores"))
        .select("test_rows", F.inline("scores"))
        .select("model", usable_row_count, "test_rows", "r2")
    )


def fit_linear_coefficients(shop_days: DataFrame) -> DataFrame:
    """Fit a least-squares revenue model on all labelled rows and return its coefficients."""
    labelled_df = labelled(prepare_examples(shop_days))
    row_count = labelled_df.count()
    terms = [*REVENUE_PROBLEM.features, "intercept"]
    coefficients = [None] * len(terms)
    if row_count:
        model = (
            models.least_squares()
            .setLabelCol(REVENUE_PROBLEM.label)
            .fit(REVENUE_PROBLEM.assemble(labelled_df))
        )
        coefficients = [*model.coefficients.toArray(), model.intercept]
    return create_literal_df(
        shop_days.sparkSession,
        ((term, value, row_count) for term, value in zip(terms, coefficients)),
        "term string, coefficient double, usable_rows bigint",
    )


def compute_boosting_errors(
    shop_days: DataFrame, sizes: ModelSizes = FULL_SIZE
) -> DataFrame:
    """Compute training and test RMSE per boosting stage, to show where the error plateaus."""
    examples = prepare_examples(shop_days)
    model = models.fit(
        REVENUE_PROBLEM.training_rows(examples), candidates(sizes)["gradient_boosting"]
    )

    def compute_rmse(held_out: bool) -> list[float | None]:
        split_df = labelled(examples).filter(F.col("held_out") == held_out)
        row_count = split_df.count()
        if model is None or not row_count:
            return [None] * sizes.trees
        split_df = REVENUE_PROBLEM.assemble(split_df).select(
            "features", F.col(REVENUE_PROBLEM.label).alias("label")
        )
        mse_by_stage = model.evaluateEachIteration(
            split_df.repartition(task_count(row_count)), "squared"
        )
        return [math.sqrt(mse) for mse in mse_by_stage]

    return create_literal_df(
        shop_days.sparkSession,
        zip(
            range(1, sizes.trees + 1),
            compute_rmse(held_out=False),
            compute_rmse(held_out=True),
        ),
        "stage int, train_rmse double, test_rmse double",
    )


def simulate_marketing_response(
    shop_days: DataFrame,
    model: Model | None,
    changes_pct: Sequence[int] = SPEND_CHANGES_PCT,
) -> DataFrame:
    """Compute mean predicted revenue on the test set for each change in marketing spend.

    All scenarios are scored in one pass, with the 0% change as the baseline.
    """
    changes = sorted({0, *changes_pct})
    change = F.col("spend_change_pct")
    mean = F.col("mean_prediction")
    test_df = prepare_examples(shop_days).filter("held_out")
    scenarios = (
        test_df.repartition(task_count(test_df.count() * len(changes)))
        .withColumn("spend_change_pct", F.explode(F.lit(changes)))
        .withColumn(
            "marketing_spend_per_day",
            F.col("marketing_spend_per_day") * (1 + change / 100),
        )
    )
    changes_df = create_literal_df(
        shop_days.sparkSession, zip(changes), "spend_change_pct int"
    )
    # The unpartitioned window holds only one row per scenario.
    baseline = F.max(F.when(change == 0, mean)).over(Window.partitionBy())
    return (
        union_by_name(
            models.predict(REVENUE_PROBLEM, scenarios, revenue=model), changes_df
        )
        .groupBy(change)
        .agg(F.avg("revenue").alias("mean_prediction"))
        .withColumn(
            "revenue_change_pct", F.try_divide(100 * (mean - baseline), baseline)
        )
        .orderBy(change)
    )


def predict_revenue(
    shop_days: DataFrame, model: Model | None, manual_inputs: DataFrame | None = None
) -> DataFrame:
    """Predict revenue for every day and for any extra rows from ``REVENUE_PROBLEM.entered``."""
    features_df = derive_features(shop_days)
    if manual_inputs is not None:
        features_df = union_by_name(features_df, manual_inputs)
    return models.predict(
        REVENUE_PROBLEM, REVENUE_PROBLEM.examples(features_df), predicted_revenue=model
    ).select("row_id", "kind", "held_out", "daily_revenue", "predicted_revenue")
