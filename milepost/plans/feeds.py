"""Select feed downloads and deduplicate feed tables by id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.partitioning import repartition_by_keys
from milepost.operators.selection import first_per_group


def deduplicate_by_id(
    df: DataFrame, id_column: str, through: str | None = None, tasks: int | None = None
) -> DataFrame:
    """Keep the first row per feed and non-null id, ordering by the remaining columns from left to right.

    Set ``through`` to the last column needed to prune later columns from the scan and shuffle; they cannot affect
    the values kept for earlier ones. Duplicates are rare, so rows are sorted only after repartitioning into
    ``tasks`` partitions, rather than in the scan tasks, whose sizes depend on the input files.
    """
    columns = df.columns[: df.columns.index(through) + 1] if through else df.columns
    keys = ["feed_id", id_column]
    valid_rows = df.select(*columns).filter(
        f"feed_id IS NOT NULL AND {id_column} IS NOT NULL"
    )
    return first_per_group(
        repartition_by_keys(valid_rows, keys, tasks),
        keys,
        [name for name in columns if name not in keys],
    )


def get_latest_downloads(
    feeds: DataFrame, source_keys: Sequence[str] = ("url",)
) -> DataFrame:
    """Return the latest download of each source by ``fetched_at``, breaking ties by highest ``feed_id``."""
    return first_per_group(
        feeds, source_keys, [F.desc("fetched_at"), F.desc("feed_id")]
    )


def filter_feeds_with_rows(feeds: DataFrame, df: DataFrame) -> DataFrame:
    """Return the feeds that have at least one row in ``df``."""
    return feeds.join(df.select("feed_id").distinct(), "feed_id", "left_semi")
