"""Tests for a streaming query that starts with a backlog of input files."""

from milepost.sources import tables
from milepost.streaming import aggregates
from tests.support import sorted_rows, write_table


def test_stop_times_backlog_is_processed_in_multiple_micro_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_STOP_TIME_BYTES_PER_PARTITION", 1)
    for sequence, stop_id in enumerate("ABC"):
        stop_time = (1, "T", stop_id, str(sequence))
        write_table(
            tmp_path / "gtfs_stop_times.parquet" / f"{sequence}.parquet",
            "gtfs_stop_times",
            [stop_time],
        )
    stop_times_stream = tables.Tables(spark, str(tmp_path)).stream("gtfs_stop_times")
    endpoints = aggregates.trip_endpoints(stop_times_stream, str(tmp_path / "ends"))
    query = endpoints.start()
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [1, 1, 1]
    assert sorted_rows(endpoints.read(), "departure_stop_id", "arrival_stop_id") == [
        ("A", "C")
    ]
