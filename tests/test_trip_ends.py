"""Tests for finding trip endpoints in bounded memory."""

import random

import pytest

from milepost.plans import calls
from milepost.sources.tables import Tables
from tests.support import (
    configured,
    make_feed,
    sorted_rows,
    sorts_while_scanning,
    write_tables,
)


@pytest.mark.parametrize(
    "find_ends", [calls.end_stops, calls.trip_endpoints, calls.counted_endpoints]
)
def test_stop_times_scan_stage_does_not_sort(spark, tmp_path, find_ends):
    stop_times_df = Tables(
        spark, write_tables(tmp_path, make_feed(1, {"T": "Alder Birch Cedar"}))
    ).gtfs("stop_times")
    assert not sorts_while_scanning(find_ends(stop_times_df), "stop_sequence")


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_endpoints_and_counts_are_independent_of_arrow_batch_size(
    spark, tmp_path, batch_rows
):
    stop_sequences = [-(2**31), -1, 0, 1, 2, 62, 63, 64, 65, 200, 2**31 - 1]
    records = [
        (feed_id, trip_id, stop_id, str(seq), "25:00")
        for feed_id in (1, 2)
        for trip_id in "TU"
        for seq in stop_sequences
        for stop_id in "BAB"
    ]
    random.Random(0).shuffle(records)
    stop_times_df = Tables(
        spark, write_tables(tmp_path, {"gtfs_stop_times": records})
    ).gtfs("stop_times")
    expected_endpoint = ("A", "01:00:00", 90_000)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual = sorted_rows(calls.counted_endpoints(stop_times_df))
    assert actual == [
        (feed_id, trip_id, *expected_endpoint, *expected_endpoint, len(stop_sequences))
        for feed_id in (1, 2)
        for trip_id in "TU"
    ]
