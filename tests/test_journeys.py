"""Tests for direct connections and earliest arrivals on timetables small enough to verify by hand."""

from datetime import date

from milepost.plans import journeys
from milepost.settings import JourneyRules
from milepost.sources.tables import Tables
from tests.support import PLACES, utc_timestamp, make_feed, write_tables

NAMES = {point: name for name, point in PLACES.items()}
SERVICE_DAY = date(2025, 1, 5)


def make_timed_feed(feed_id, trips, **options):
    """Build a feed with stop times from trips in the format ``"Alder 8:00, Birch 9:30"``."""
    stop_times = [
        (feed_id, trip_id, stop_time.split()[0], str(sequence), *stop_time.split()[1:])
        for trip_id, stops in trips.items()
        for sequence, stop_time in enumerate(stops.split(","))
    ]
    return make_feed(feed_id, trips, **options) | {"gtfs_stop_times": stop_times}


def test_direct_connections_count_each_train_once_per_station_pair(spark, tmp_path):
    trips = {
        "loop": "Alder 8:00, Birch 11:00, Alder 12:00, Birch 14:00",
        "same later": "Alder 9:00, Birch 12:00, Alder 13:00, Birch 15:00",
        "untimed": "Alder, Elm, Birch",
    }
    superseded = make_timed_feed(1, {"old": "Cedar 8:00, Dale 9:00"}, url="u")
    tables = Tables(
        spark,
        write_tables(
            tmp_path,
            superseded,
            make_timed_feed(2, trips, url="u", fetched_at=utc_timestamp(2)),
        ),
    )
    connections = journeys.find_direct_connections(tables.timetable).collect()
    assert {
        (NAMES[row[:2]], NAMES[row[2:4]]): (row.trains, row.fastest_seconds)
        for row in connections
    } == {
        ("Alder", "Birch"): (3, 7200),
        ("Birch", "Alder"): (2, 3600),
        ("Elm", "Birch"): (1, None),
    }


def test_earliest_arrivals_transfer_across_feeds_and_respect_time_constraints(
    spark, tmp_path
):
    hub_trips = {
        "too early": "Alder 6:59, Dale 7:30",
        "first": "Alder 7:00, Birch 8:00",
        "backwards": "Alder 9:00, Cedar 7:10",
        "as early and direct": "Alder 7:30, Elm 10:00",
    }
    connecting_trips = {
        "too tight": "Birch 8:09, Cedar 8:30",
        "caught": "Birch 8:10, Cedar 9:00, Elm 10:00, Dale 25:00",
    }
    tables = Tables(
        spark,
        write_tables(
            tmp_path,
            make_timed_feed(1, hub_trips),
            make_timed_feed(2, connecting_trips),
        ),
    )
    arrivals = journeys.compute_earliest_arrivals(
        tables.timetable, SERVICE_DAY, JourneyRules(7 * 3600, 600)
    ).collect()
    assert {
        NAMES[row[:2]]: (NAMES[row[2:4]], row.arrival_seconds / 3600, row.rides)
        for row in arrivals
    } == {
        "Birch": ("Alder", 8, 1),
        "Cedar": ("Alder", 9, 2),
        "Elm": ("Alder", 10, 1),
        "Dale": ("Alder", 25, 2),
    }
