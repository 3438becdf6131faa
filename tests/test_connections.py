"""Test shuffle volume and prefiltering in the direct connections query."""

from milepost.plans import journeys
from milepost.plans.journeys import find_direct_connections
from milepost.sources.tables import Tables
from tests.support import make_feed, plan_stages, sorted_rows, write_tables


def test_stop_times_are_shuffled_once(spark, tmp_path):
    trips = {f"T{i}": "Alder Birch Cedar" for i in range(100)}
    connections = find_direct_connections(
        Tables(spark, write_tables(tmp_path, make_feed(1, trips))).timetable
    )
    assert sorted_rows(connections, "trains", "fastest_seconds") == [
        (100, 3600),
        (100, 3600),
        (100, 7200),
    ]
    assert (
        sum(shuffled_rows >= 300 for shuffled_rows, _ in plan_stages(connections)) == 1
    )


def test_bus_trip_is_excluded_even_if_it_passes_prefilter(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journeys, "maybe_matching", lambda df, *_: df)
    feeds = make_feed(1, {"train": "Alder Birch"}), make_feed(
        2, {"bus": "Cedar Dale"}, route_type="3"
    )
    connections = find_direct_connections(
        Tables(spark, write_tables(tmp_path, *feeds)).timetable
    )
    assert sorted_rows(connections, "from_lat", "to_lat") == [(48.0, 50.0)]
