"""Tests for tie-breaking, null handling and invalid values, using hand-written inputs and expected results."""

import pytest

from milepost.plans import calls, catalog, stops, transport_mart, transport_trips
from milepost.plans.feeds import deduplicate_by_id, get_latest_downloads
from milepost.settings import TransportSettings
from milepost.sources.gtfs import FEEDS_SCHEMA, gtfs_schema
from tests.support import PLACES, utc_timestamp, make_df, sorted_rows

TRIPS_SCHEMA = (
    "departure_station string, departure_lat double, departure_lon double, arrival_station string, "
    "arrival_lat double, arrival_lon double, transport_type string, train_type int, distance_km double"
)


def trains(spark, *trips):
    records = [
        (
            origin,
            *PLACES[origin],
            destination,
            *PLACES[destination],
            "train",
            106,
            distance_km,
        )
        for origin, destination, distance_km in trips
    ]
    return make_df(spark, records, TRIPS_SCHEMA)


@pytest.mark.parametrize("on_great_circle", [False, True])
@pytest.mark.parametrize("least", [0, 100])
def test_filters_out_non_positive_declared_distances(spark, on_great_circle, least):
    settings = TransportSettings(
        min_on_great_circle=on_great_circle, min_distance_km=least
    )
    trips = trains(
        spark, *(("Alder", "Birch", distance_km) for distance_km in (0.0, -1.0, 150.0))
    )
    assert sorted_rows(
        transport_trips.filter_long_trips(trips, settings), "distance_km"
    ) == [(150,)]


def test_route_type_determines_emission_class(spark):
    settings = TransportSettings(suburban_route_types="105-107", co2_suburban=2)
    assert sorted_rows(
        transport_trips.filter_long_trips(
            trains(spark, ("Alder", "Birch", 150.0)), settings
        ),
        "co2_kg",
    ) == [(300,)]


def test_deduplicate_by_id_keeps_first_row_sorted_ascending_nulls_last(spark):
    routes = [
        (1, "R", None, "a"),
        (1, "R", "3", "b"),
        (1, "R", "2", None),
        (1, "R", "2", "z"),
        (1, None, "2", "a"),
    ]
    df = make_df(
        spark,
        [*routes, (2, "R", None, None)],
        "feed_id bigint, route_id string, kind string, name string",
    )
    assert sorted_rows(deduplicate_by_id(df, "route_id")) == [
        (1, "R", "2", "z"),
        (2, "R", None, None),
    ]


def test_latest_download_breaks_timestamp_ties_by_highest_feed_id(spark):
    downloads = [
        (feed_id, "u", "o", None, "zip", utc_timestamp(month))
        for feed_id, month in ((1, 2), (2, 2), (3, 1))
    ]
    feeds = make_df(spark, downloads, FEEDS_SCHEMA)
    assert sorted_rows(get_latest_downloads(feeds), "feed_id") == [(2,)]
    assert sorted_rows(
        catalog.find_urls_without_trips(
            feeds, make_df(spark, [("1",), ("3",)], "source string")
        )
    ) == [("u",)]


def test_trip_endpoints_break_sequence_ties_by_lowest_stop_id(spark):
    stop_sequences = [
        ("B", "1"),
        ("A", "1.0"),
        (" ", "1"),
        ("D", "10"),
        ("C", "10"),
        ("E", "9"),
        ("F", "last"),
    ]
    stop_times = make_df(
        spark,
        [(1, "T", *stop, None, None) for stop in stop_sequences],
        gtfs_schema("stop_times"),
    )
    assert sorted_rows(calls.end_stops(stop_times)) == [(1, "T", "A", "C")]


def test_stop_inherits_from_direct_parent_only(spark):
    stop_hierarchy = [
        (1, "platform", "Own", "1", "2", "de", " hall ", None),
        (1, "hall", None, "48,5", "unreadable", None, "top", None),
        (1, "top", "Top", None, None, "fr", "nan", None),
    ]
    resolved = stops.resolve_parents(
        make_df(spark, stop_hierarchy, gtfs_schema("stops"))
    )
    assert sorted_rows(resolved, "stop_id", "stop_name", "lat", "lon", "country") == [
        ("hall", "Top", 48.5, None, "FR"),
        ("platform", "Own", 48.5, None, "DE"),
        ("top", "Top", None, None, "FR"),
    ]


def test_both_directions_merge_into_one_trajet_with_minimum_distance(spark):
    old_trips = transport_trips.filter_long_trips(
        trains(spark, ("Birch", "Alder", 200.0), ("Alder", "Birch", 300.0))
    )
    new_trips = transport_trips.filter_long_trips(
        trains(spark, ("Alder", "Birch", 250.0), ("Cedar", "Alder", 900.0))
    )
    mart = transport_mart.build_mart(old_trips.union(new_trips))
    trip_counts = transport_mart.count_trips(mart, old=old_trips, new=new_trips)
    assert sorted_rows(
        trip_counts,
        "departure_station_id",
        "arrival_station_id",
        "old",
        "new",
        "distance_km",
    ) == [
        (1, 2, 2, 1, 200),
        (1, 3, 0, 1, 900),
    ]
    failed_check_counts = (
        mart.load_checks(mart).filter("violations > 0").groupBy("load_mode").count()
    )
    assert sorted_rows(failed_check_counts) == [("append", 3)]
