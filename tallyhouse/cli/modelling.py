"""Commands for running modelling studies and scoring with their saved models."""

import argparse

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli import options
from tallyhouse.cli.options import Arguments, command, option, output_options
from tallyhouse.plans.modelling import housing, shop, tuning
from tallyhouse.plans.modelling.examples import Problem
from tallyhouse.plans.modelling.findings import Findings
from tallyhouse.plans.modelling.models import ModelSizes, predict
from tallyhouse.sources.csv_files import load_csv
from tallyhouse.sources.schemas import HOUSING_BLOCKS, SHOP_DAYS, Table
from tallyhouse.sources.scratch import make_scratch_path

_STUDY = option("--study", "folder of the study's tables and model", required=True)
_TREES = option(
    "--trees", "trees or stages per ensemble", type=int, default=ModelSizes.trees
)
_SIZES = (
    _TREES,
    option(
        "--forest-depth",
        "depth of the forest",
        type=int,
        default=ModelSizes.forest_depth,
    ),
)


def _add_table_or_csv_options(parser: argparse.ArgumentParser) -> None:
    options.source_options(parser).add_argument(
        "--csv", help="CSV file or folder with a header"
    )
    parser.add_argument(
        "--split-csv",
        action="store_true",
        help="read each CSV file with many tasks; no value may then hold a line break",
    )


def _feature_options(problem: Problem) -> list[options.Option]:
    flags = (f"--{name.replace('_', '-')}" for name in problem.features)
    return [
        option(flag, "a feature", type=float, required=True, metavar="X")
        for flag in flags
    ]


def _rows(spark: SparkSession, args: Arguments, table: Table) -> DataFrame:
    if args.csv:
        staging_path = make_scratch_path(spark, table.name)
        return load_csv(
            spark, args.csv, table, staging_path, line_breaks=not args.split_csv
        ).read()
    return options.build_warehouse(spark, args).read(table)


def _load_model(spark: SparkSession, args: Arguments) -> Model:
    model = Findings(spark, args.study).model.load()
    if model is None:
        raise SystemExit(f"no model has been saved in {args.study}")
    return model


@command(_add_table_or_csv_options, _STUDY, *_SIZES)
def shop_study(spark: SparkSession, args: Arguments) -> None:
    """Explore daily coffee shop data, compare five revenue models and save the random forest."""
    sizes = options.settings_from_args(args, ModelSizes)
    findings = shop.run_study(_rows(spark, args, SHOP_DAYS), args.study, sizes)
    findings.table("scores").read().show()


@command(_add_table_or_csv_options, _STUDY, output_options)
def score_shops(spark: SparkSession, args: Arguments) -> None:
    """Predict daily coffee shop revenue with a study's saved random forest."""
    shop_days = _rows(spark, args, SHOP_DAYS)
    options.write_output(
        shop.predict_revenue(shop_days, _load_model(spark, args)), args
    )


@command(_add_table_or_csv_options, _STUDY, output_options)
def marketing_whatif(spark: SparkSession, args: Arguments) -> None:
    """Simulate how changes in marketing spend affect coffee shop revenue."""
    shop_days = _rows(spark, args, SHOP_DAYS)
    options.write_output(
        shop.simulate_marketing_response(shop_days, _load_model(spark, args)), args
    )


@command(_STUDY, *_feature_options(shop.REVENUE_PROBLEM))
def quote_shop(spark: SparkSession, args: Arguments) -> None:
    """Predict one day of coffee shop revenue from the given feature values."""
    input_df = shop.REVENUE_PROBLEM.examples(
        shop.REVENUE_PROBLEM.entered(spark, [vars(args)])
    )
    predictions = predict(
        shop.REVENUE_PROBLEM, input_df, predicted_revenue=_load_model(spark, args)
    )
    predictions.select("kind", "predicted_revenue").show()


@command(_add_table_or_csv_options, _STUDY, *_SIZES)
def house_study(spark: SparkSession, args: Arguments) -> None:
    """Explore housing block data, then fit, save and evaluate the price model."""
    sizes = options.settings_from_args(args, ModelSizes)
    findings = housing.run_study(_rows(spark, args, HOUSING_BLOCKS), args.study, sizes)
    findings.table("scores").read().show()


@command(
    _add_table_or_csv_options,
    _STUDY,
    _TREES,
    option(
        "--depths", "depths to choose from", type=int, nargs="+", default=tuning.DEPTHS
    ),
    option("--folds", "folds of the training rows", type=int, default=tuning.FOLDS),
)
def tune_house_forest(spark: SparkSession, args: Arguments) -> None:
    """Tune tree depth by cross-validation, then fit, save and evaluate the price model."""
    blocks = _rows(spark, args, HOUSING_BLOCKS)
    findings = tuning.tune_depth(
        blocks, args.study, args.depths, args.folds, args.trees
    )
    findings.table("tuning").read().show()


@command(_add_table_or_csv_options, _STUDY, output_options)
def score_houses(spark: SparkSession, args: Arguments) -> None:
    """Predict housing block prices with a study's saved model."""
    blocks = _rows(spark, args, HOUSING_BLOCKS)
    options.write_output(housing.price_blocks(blocks, _load_model(spark, args)), args)


@command(_STUDY, *_feature_options(housing.PRICE))
def quote_house(spark: SparkSession, args: Arguments) -> None:
    """Predict the price for one housing block from the given feature values."""
    input_df = housing.PRICE.examples(housing.PRICE.entered(spark, [vars(args)]))
    housing.with_price(input_df, _load_model(spark, args)).select(
        "kind", "predicted_value"
    ).show()


COMMANDS = (
    shop_study,
    score_shops,
    marketing_whatif,
    quote_shop,
    house_study,
    tune_house_forest,
    score_houses,
    quote_house,
)
