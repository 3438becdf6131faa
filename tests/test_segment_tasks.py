"""Tests for the number of rows each task sorts when building links from a timetable."""

import re

import pytest
from milepost.operators import partitioning
from milepost.plans import rail_segments
from milepost.plans.feeds import deduplicate_by_id
from milepost.queries.rail import rail_segments_lenient, rail_segments_valid
from milepost.sources.tables import Tables
from tests.support import make_feed, plan_stages, sorts_while_scanning, write_tables


@pytest.fixture
def data_dir(tmp_path, monkeypatch):
    """Write a feed with 22 trips and 5 stops, and limit tasks to two rows."""
    monkeypatch.setattr(partitioning, "_MOST_ROWS_PER_TASK", 2)
    return write_tables(
        tmp_path / "tables", make_feed(1, {f"T{i}": "Alder Birch" for i in range(22)})
    )


def capture_return_values(monkeypatch, module, function_name):
    """Patch a function with a spy and return the list that collects its return values."""
    original = getattr(module, function_name)
    results = []

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, function_name, spy)
    return results


def shuffle_task_counts(df, last_key):
    """Return the distinct partition counts of the shuffles whose last partitioning key is ``last_key``."""
    shuffles = " ".join(steps[0] for _, steps in plan_stages(df))
    return {
        int(count)
        for count in re.findall(rf" {last_key}#\d+, (\d+)\), [A-Z]", shuffles)
    }


@pytest.mark.parametrize("kind", ["route", "trip", "stop"])
def test_deduplicate_by_id_does_not_sort_in_scan_stage(spark, data_dir, kind):
    deduplicated = deduplicate_by_id(
        Tables(spark, data_dir).gtfs(f"{kind}s"), f"{kind}_id"
    )
    assert not sorts_while_scanning(deduplicated, f"{kind}_id")


def test_trip_and_stop_partitions_scale_with_row_count(spark, data_dir, monkeypatch):
    captured_tables = []
    monkeypatch.setattr(
        rail_segments,
        "scratch_tables",
        lambda *tables: captured_tables.extend(tables) or tables,
    )
    rail_segments.extract_segments(Tables(spark, data_dir).timetable)
    trips, stops = captured_tables
    assert (
        shuffle_task_counts(trips, "trip_id"),
        shuffle_task_counts(stops, "stop_id"),
    ) == ({11}, {3})


@pytest.mark.parametrize("query", [rail_segments_valid, rail_segments_lenient])
def test_deduplication_partitions_scale_with_trip_count(spark, data_dir, query):
    assert shuffle_task_counts(query(spark, data_dir), "service_date") == {11}
