"""Discovery and execution of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hashmark.plans import (
    features,
    forecasts,
    preparation,
    profiles,
    quality,
    requests,
    runs,
    scoring,
    streams,
    training,
)
from hashmark.sources.storage import publish

_QUERY_MODULES = (
    features,
    forecasts,
    preparation,
    profiles,
    quality,
    requests,
    runs,
    scoring,
    streams,
    training,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a named query on the tables in `data_dir`, publishing the result to `output_path` if set."""
    queries = discover_queries()
    if name not in queries:
        raise LookupError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}."
        )
    result = queries[name](spark, data_dir)
    return publish(result, output_path) if output_path else result
