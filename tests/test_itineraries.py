"""Test stop time lookups for selected trips."""

from milepost.plans.countries import clean_countries
from milepost.plans.rail_mart import build_trip_calls
from milepost.sources.tables import Tables
from tests.support import make_feed, make_df, plan_stages, sorted_rows, write_tables


def test_unselected_trips_are_filtered_before_shuffle(spark, tmp_path):
    tables = Tables(
        spark,
        write_tables(
            tmp_path, make_feed(1, {f"T{i}": "Alder Birch" for i in range(200)})
        ),
    )
    trip_calls = build_trip_calls(
        tables.timetable,
        clean_countries(tables.country_list),
        make_df(spark, [("T7",)], "id string"),
    )
    assert sorted_rows(
        trip_calls.selectExpr("trip_id", "stop_name", "string(date_value)")
    ) == [
        ("T7", "Alder", "2025-01-05"),
        ("T7", "Birch", "2025-01-05"),
    ]
    assert max(shuffled_rows for shuffled_rows, _ in plan_stages(trip_calls)) < 10
