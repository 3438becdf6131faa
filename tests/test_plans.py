"""Tests for query plan properties that affect scalability."""

import re

import pytest
from milepost.plans import transport_search
from milepost.plans.rail_segments import extract_segments
from milepost.plans.transport_mart import build_mart
from milepost.plans.transport_trips import filter_long_trips, build_timetable_trips
from milepost.settings import RailSettings
from milepost.sources.tables import Tables
from tests.support import (
    LARGE_INPUT_CONF,
    configured,
    make_feed,
    sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    feeds = make_feed(1, {"train": "Alder Birch"}), make_feed(
        2, {"bus": "Cedar Dale"}, route_type="3"
    )
    return Tables(spark, write_tables(tmp_path_factory.mktemp("tables"), *feeds))


def get_physical_plan(df):
    with configured(df.sparkSession, LARGE_INPUT_CONF):
        return df._jdf.queryExecution().executedPlan().toString()


def joins_below_top_k(plan, sort_key):
    """Return the join types in the subtree of the top-k node ordered by ``sort_key``."""
    lines = [re.match(r"([ :+-]*)(.*)", line).groups() for line in plan.splitlines()]
    start = next(
        i
        for i, (_, node) in enumerate(lines)
        if re.match(rf"TakeOrdered.*orderBy=\[{sort_key}", node)
    )
    end = next(
        (
            i
            for i in range(start + 1, len(lines))
            if len(lines[i][0]) <= len(lines[start][0])
        ),
        len(lines),
    )
    return [
        join_type
        for _, node in lines[start:end]
        for join_type in re.findall(r"Join .*?(Left\w+|Inner)", node)
    ]


def test_stop_times_are_filtered_by_mode_before_finding_trip_endpoints(tables):
    def find_endpoints(stop_times):
        assert sorted_rows(stop_times, "trip_id") == [("train",)] * 2
        assert "SortMergeJoin" not in get_physical_plan(stop_times.select("*"))
        return stop_times.selectExpr(
            "feed_id",
            "trip_id",
            "stop_id AS departure_stop_id",
            "stop_id AS arrival_stop_id",
        )

    assert "gtfs_stops" not in str(
        build_timetable_trips(tables.timetable, find_ends=find_endpoints).inputFiles()
    )


def test_segments_use_materialized_stops_and_filter_routes_first(tables):
    segments = extract_segments(
        tables.timetable, settings=RailSettings(route_types="2")
    )
    assert not re.search("gtfs_(stops|routes)", str(segments.inputFiles()))
    assert sorted_rows(segments, "trip_id") == [("train",)]


@pytest.mark.parametrize(
    "search", [transport_search.search_trips, transport_search.search_trajets]
)
def test_trajets_are_paginated_before_name_lookups(tables, search):
    results = search(
        build_mart(filter_long_trips(build_timetable_trips(tables.timetable))),
        type_transport="train",
    )
    assert joins_below_top_k(get_physical_plan(results), "trajet_id") == ["LeftSemi"]
