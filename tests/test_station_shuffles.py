"""Tests for the number of rows shuffled when resolving parent stops and joining nearby stops."""

from milepost.operators.proximity import join_within_distance
from milepost.plans.stops import resolve_parents
from milepost.queries.timetables import station_fuzzy_matching
from milepost.sources.tables import Tables
from tests.support import plan_stages, sorted_rows, write_tables


def test_probe_rows_are_replicated_only_near_grid_cell_boundaries(spark):
    points = spark.range(1000).selectExpr(
        "40 + id * 0.0137 AS lat", "id * 0.0211 AS lon"
    )
    pairs = join_within_distance(
        points, ("lat", "lon"), points.toDF("north", "east"), ("north", "east"), 0.5
    )
    assert sum(rows_written for rows_written, _ in plan_stages(pairs)) < 3500


def test_only_stops_with_a_parent_are_shuffled_twice(spark, tmp_path):
    stops = [(1, f"S{i}", "Alder", "48", "2", "fr") for i in range(100)]
    stops += [
        (1, "broken", None, "n/a", None, None, "S0"),
        (1, "child", "Own", "50", "4", "de", "broken"),
    ]
    resolved = resolve_parents(
        Tables(spark, write_tables(tmp_path, {"gtfs_stops": stops})).gtfs("stops")
    )
    assert (
        sum(rows_written for rows_written, _ in plan_stages(resolved)) == len(stops) + 2
    )
    assert sorted_rows(resolved)[-2:] == [
        (1, "broken", "Alder", 48.0, 2.0, "FR", None),
        (1, "child", "Own", None, 4.0, "DE", "de"),
    ]


def test_misspelled_names_are_matched_across_region_boundaries(spark, tmp_path):
    # Synthetic stops every 440 metres along 130 kilometres, alternating between two spellings.
    stops = [
        (1, f"S{i:03}", ("Zelwoeux", "Zelweux")[i % 2], f"{48 + i * 0.004:.3f}", "2")
        for i in range(300)
    ]
    matched = station_fuzzy_matching(
        spark, write_tables(tmp_path, {"gtfs_stops": stops})
    )
    assert sorted_rows(matched, "station_id") == [("1:S000",)] * 300
