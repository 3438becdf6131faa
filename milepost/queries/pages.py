"""Batch execution of saved search requests."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_search_requests(
    search_fn: Callable[..., DataFrame],
    source: object,
    requests: Mapping[str, Mapping[str, object]],
) -> DataFrame:
    """Run each request and union the result pages, adding the request name as a ``request`` column."""
    pages = (
        search_fn(source, **filters).select(F.lit(name).alias("request"), "*")
        for name, filters in requests.items()
    )
    return reduce(DataFrame.union, pages)
