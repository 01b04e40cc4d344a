"""All jobs and reports, exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is the path of a :class:`~orderlake.queries.data_folder.DataFolder`. Jobs write their
tables to a new directory under ``spark.checkpoint.dir`` and never modify the input, so these
functions serve as dry runs on a copy of real data and as usage examples for the library.

The ``sql`` directory has DuckDB SQL equivalents of many queries; the tests compare the results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlake.queries import (
    audits,
    ingest,
    live,
    predictions,
    reports,
    steps,
    upkeep,
    warehouse,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            warehouse,
            steps,
            upkeep,
            audits,
            reports,
            live,
            predictions,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
