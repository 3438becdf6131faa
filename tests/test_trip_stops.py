"""Tests for building the trip stops table across multiple trip ID range partitions."""

from milepost.operators import partitioning
from milepost.plans.countries import clean_countries
from milepost.plans.rail_mart import trip_stops
from milepost.sources.tables import Tables
from tests.support import make_feed, plan_stages, sorted_rows, write_tables


def test_trip_stops_are_joined_and_assigned_keys_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "_MOST_ROWS_PER_TASK", 100)
    trips = dict.fromkeys(
        (f"{prefix}{number}" for prefix in "Té😀" for number in range(25)),
        "Alder Nowhere Birch Dale",
    )
    tables = Tables(
        spark, write_tables(tmp_path, make_feed(1, trips), make_feed(2, trips))
    )
    trip_stops_df = trip_stops(tables.timetable, clean_countries(tables.country_list))

    expected = [
        (trip_id, stop_name)
        for trip_id in sorted(trips)
        for stop_name in ("Alder", "Birch", "Dale")
    ]
    assert sorted_rows(trip_stops_df, "trip_stop_key", "trip_id", "stop_name") == [
        (key, *trip_stop) for key, trip_stop in enumerate(expected, 1)
    ]
    # The feed ownership lookup is shuffled only because broadcast joins are disabled here.
    large_shuffle_stages = [
        operators
        for rows_written, operators in plan_stages(trip_stops_df)
        if rows_written >= len(expected) and "feed_id" not in operators[0]
    ]
    assert len(large_shuffle_stages) == 1 and any(
        operator.startswith("FileScan") for operator in large_shuffle_stages[0]
    )
