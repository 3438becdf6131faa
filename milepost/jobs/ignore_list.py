"""Persistent list of feed URLs to skip in future downloads."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.lineage import checkpoint
from milepost.plans.catalog import merge_ignore_list
from milepost.sinks.store import TableStore
from milepost.sources.columns import empty_dataframe

_TABLE = "urls"
_SCHEMA = "url string"


class IgnoreList:
    """Ignored feed URLs, stored in a folder as sorted text with one URL per line."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = TableStore(spark, folder, "text")

    def urls(self) -> DataFrame:
        """Return the ignored URLs, or an empty DataFrame before the first update."""
        return (
            self._store.read(_TABLE, _SCHEMA)
            if self._store.loads()
            else empty_dataframe(self._store.spark, _SCHEMA)
        )

    def update(
        self,
        empty_feeds_df: DataFrame,
        external_urls_df: DataFrame | None = None,
        reset: bool = False,
    ) -> DataFrame:
        """Merge in the URLs of empty feeds and external ignore lists, discarding stored URLs first if ``reset`` is set.

        Returns each URL with its ``was_listed`` and ``is_barren`` flags.
        """
        ignored_df = self.urls().limit(0) if reset else self.urls()
        if external_urls_df is not None:
            ignored_df = ignored_df.union(external_urls_df)
        merged_df = checkpoint(merge_ignore_list(ignored_df, empty_feeds_df))
        self._store.replace({_TABLE: merged_df.select("url").orderBy("url")})
        return merged_df
