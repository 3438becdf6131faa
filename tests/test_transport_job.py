"""Tests for the rail and air transport job: published output, reporting, crash recovery and reruns."""

from dataclasses import replace

import pytest
from milepost.plans import flights
from milepost.queries.transport import (
    transport_mart_from_files,
    transport_mart_from_lists,
)
from milepost.settings import TransportSettings
from milepost.sources.columns import MissingColumnsError
from milepost.sources.tables import Tables
from tests.support import utc_timestamp, make_df, sorted_rows, write_tables


@pytest.fixture
def tables(spark, tmp_path_factory):
    return lambda *feeds: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), *feeds)
    )


def test_flights_and_airports_need_only_required_columns(spark):
    airports_df = make_df(
        spark,
        [("aaaa", 48.0, 2.0), ("BBBB", 50.0, 4.0)],
        "ICAO string, lat double, Longitude double",
    )
    minimal_flights_df = make_df(
        spark, [("AAAA", " bbbb")] * 2, "ADEP string, ades string"
    )
    trips_df = flights.build_flight_trips(
        minimal_flights_df, airports_df, TransportSettings(default_flight_country="FR")
    )
    assert (
        sorted_rows(trips_df, "specificite", "departure_station", "arrival_country")
        == [("Avion", "AAAA", "FR")] * 2
    )
    with pytest.raises(MissingColumnsError, match="ades"):
        flights.build_flight_trips(minimal_flights_df.drop("ades"), airports_df)
    with pytest.raises(MissingColumnsError, match="latitude"):
        flights.clean_airports(airports_df.drop("lat"))
