"""Tests that the rail job keeps the rows of a large feed distributed across tasks."""

import re
from milepost.queries.rail import rail_segments_by_route_type
from milepost.sources.tables import Tables
from tests.support import make_feed, plan_stages, sorted_rows, write_tables

MIN_SHUFFLE_ROWS = 22


def shuffles_by_feed(df):
    """Return the shuffles of at least ``MIN_SHUFFLE_ROWS`` rows that are partitioned only by feed ID."""
    large_shuffles = (
        steps[0]
        for rows_written, steps in plan_stages(df)
        if rows_written >= MIN_SHUFFLE_ROWS
    )
    keys_by_shuffle = {
        shuffle: re.findall(r"(\w+)#\d+", shuffle)
        for shuffle in large_shuffles
        if "hashpartitioning" in shuffle
    }
    assert keys_by_shuffle
    return [
        shuffle
        for shuffle, keys in keys_by_shuffle.items()
        if all(key.endswith("feed_id") for key in keys)
    ]


def test_route_type_filter_does_not_shuffle_segments_by_feed(spark, tmp_path):
    trips = {f"T{i}": "Alder Birch" for i in range(MIN_SHUFFLE_ROWS)}
    train_feed = make_feed(1, trips)
    bus_feed = make_feed(2, trips, route_type="3")
    feed_without_routes = make_feed(3, trips) | {"gtfs_routes": []}
    segments = rail_segments_by_route_type(
        spark, write_tables(tmp_path, train_feed, bus_feed, feed_without_routes)
    )
    assert (
        sorted_rows(segments, "feed_id")
        == [(1,)] * MIN_SHUFFLE_ROWS + [(3,)] * MIN_SHUFFLE_ROWS
    )
    assert shuffles_by_feed(segments) == []
