"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickertone.queries import (
    collection,
    evaluation,
    features,
    modelling,
    reports,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public ``(spark, data_dir) -> DataFrame`` function in the query modules, keyed by name."""
    expected_annotations = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
    return {
        name: function
        for module in (collection, text, features, reports, evaluation, modelling)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and function.__module__ == module.__name__
        and function.__annotations__ == expected_annotations
    }
