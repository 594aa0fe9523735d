"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.alerts import queries as alerts
from tallyhouse.plans.fulfillment import queries as fulfillment
from tallyhouse.plans.lead_time import queries as lead_time
from tallyhouse.plans.marketing import queries as marketing
from tallyhouse.plans.modelling import queries as modelling
from tallyhouse.plans.report import queries as report
from tallyhouse.plans.sales import queries as sales
from tallyhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        report,
        sales,
        marketing,
        lead_time,
        fulfillment,
        alerts,
        modelling,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
