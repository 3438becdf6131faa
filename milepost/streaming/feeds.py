"""Incremental staging of feeds from a stream of download records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from milepost.jobs.staging import FeedStaging
from milepost.plans.countries import clean_countries
from milepost.sources.tables import Tables
from milepost.streaming.upserts import start_foreach_batch


class FeedStream:
    """Incrementally updates a ``FeedStaging`` from a stream of ``feeds`` rows.

    A download's files must be in the tables under ``data_dir`` by the time its row arrives. Only a newer
    download replaces a source's segments, so late and replayed rows have no effect.
    """

    def __init__(self, downloads: DataFrame, data_dir: str, output_dir: str):
        self._downloads = downloads
        self._data_folder = data_dir
        self._folder = output_dir

    def _stage(self, batch: DataFrame) -> None:
        # Reload the tables for each micro-batch to pick up newly added files.
        tables = Tables(batch.sparkSession, self._data_folder)
        staging = FeedStaging(batch.sparkSession, self._folder)
        staging.stage(
            tables.timetable.with_feeds(batch), clean_countries(tables.country_list)
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream."""
        return start_foreach_batch(self._downloads, self._stage, self._folder, interval)

    def read(self) -> DataFrame:
        """Return the staged segments as of the last completed micro-batch."""
        return FeedStaging(self._downloads.sparkSession, self._folder).segments()
