"""Tests for which tables are broadcast and which keys trips are shuffled by during segment extraction."""

import pytest

from milepost.operators import partitioning
from milepost.plans import rail_segments
from milepost.queries.rail import rail_segments_lenient
from milepost.sources.tables import Tables
from tests.support import make_feed, final_plan, plan_stages, sorted_rows, write_tables


@pytest.fixture
def timetable(spark, tmp_path, monkeypatch):
    """Build two train feeds and a bus feed, each with one route and one service, and limit tasks to two rows."""
    monkeypatch.setattr(partitioning, "_MOST_ROWS_PER_TASK", 2)
    feeds = (
        make_feed(feed_id, {"T": "Alder Birch"}, route_type=route_type)
        for feed_id, route_type in enumerate("223")
    )
    return Tables(spark, write_tables(tmp_path, *feeds)).timetable


def is_broadcast(df, join_key):
    """Return whether the single lookup join on ``join_key`` is a broadcast join."""
    (join,) = (
        step
        for step in final_plan(df).splitlines()
        if "Join" in step and f"_listed_{join_key}" in step
    )
    return "Broadcast" in join


@pytest.mark.parametrize("key", ["route_id", "service_id"])
def test_many_routes_or_services_in_small_files_are_not_broadcast(
    timetable, monkeypatch, key
):
    captured_tables = []
    monkeypatch.setattr(
        rail_segments,
        "scratch_tables",
        lambda *tables: captured_tables.extend(tables) or tables,
    )
    rail_segments.extract_segments(timetable)
    trips, _ = captured_tables
    assert sorted_rows(
        trips.filter("service_date = '2025-01-05'"), "feed_id", "route_type"
    ) == [(0, 2), (1, 2), (2, 3)]
    assert not is_broadcast(trips, key)


def test_trips_are_not_shuffled_by_country_or_feed_alone(spark, tmp_path):
    trips = {f"T{i}": "Alder Birch" for i in range(22)}
    data_dir = write_tables(
        tmp_path,
        make_feed(1, trips),
        {"country_ref": [("FR", "France", "France", "FRA")]},
    )
    segments = rail_segments_lenient(spark, data_dir)
    assert sorted_rows(segments, "country", "operator") == [("FR", "rail")] * len(trips)
    shuffles = [
        steps[0]
        for rows_written, steps in plan_stages(segments)
        if rows_written >= len(trips)
    ]
    hash_shuffles = [shuffle for shuffle in shuffles if "hashpartitioning" in shuffle]
    assert hash_shuffles
    assert [
        shuffle
        for shuffle in hash_shuffles
        if "trip_id" not in shuffle and "stop_id" not in shuffle
    ] == []
