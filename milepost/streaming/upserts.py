"""Upserts that keep a persisted table in sync with a streaming aggregation."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from milepost.operators.lineage import scratch_scope
from milepost.sinks.store import KeyedTable


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame], object],
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``handler``, which must be idempotent.

    The checkpoint is stored under ``output_dir``, so a restart resumes where the stream stopped. Without a trigger
    ``interval`` such as ``"5 minutes"``, the query processes all available data and terminates. Scratch data is
    cleaned up after each micro-batch.
    """

    def handle_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope():
            handler(batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .option("checkpointLocation", f"{output_dir}/_progress")
        .trigger(**trigger)
        .start()
    )


class StoredAggregate:
    """A streaming aggregation whose updated rows are upserted into a persisted table.

    Spark's state store holds the running aggregates, so the cost of a micro-batch scales with the keys it updates.
    Rows contain full values rather than deltas, so replaying a micro-batch after a restart is idempotent.
    """

    def __init__(self, aggregated: DataFrame, keys: Sequence[str], output_dir: str):
        self._aggregated = aggregated
        self._folder = output_dir
        self._table = KeyedTable(
            aggregated.sparkSession, output_dir, keys, aggregated.schema
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream."""
        return start_foreach_batch(
            self._aggregated, self._table.upsert, self._folder, interval
        )

    def read(self) -> DataFrame:
        """Return the persisted table as of the last completed micro-batch."""
        return self._table.read()
