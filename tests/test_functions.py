"""Test scalar column expressions on edge cases that break naive parsing."""

import itertools
import math
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from milepost.functions import clock, countries, geo, names, services, text, urls
from milepost.settings import TransportSettings, parse_int_ranges
from tests.support import utc_timestamp, make_df, great_circle_km, sorted_rows


def evaluate(spark, function, rows: list[tuple], types: str) -> list:
    columns = [f"c{index}" for index in range(len(types.split()))]
    schema = ", ".join(["n int", *map(" ".join, zip(columns, types.split()))])
    df = make_df(spark, [(index, *values) for index, values in enumerate(rows)], schema)
    return [
        value
        for _, value in sorted_rows(df.select("n", function(*columns).alias("value")))
    ]


TEXT_CASES = {
    text.number: {
        "2": 2.0,
        " 2,5 ": 2.5,
        "-1.5": -1.5,
        "1e3": None,
        "+1": None,
        ".5": None,
        "NaN": None,
        "2\n": None,
    },
    text.integer: {
        " 2,9": 2,
        "-2.9": -2,
        "-0.5": 0,
        "2147483647.9": 2147483647,
        "2147483648": None,
        "": None,
        "٣": None,
    },
    text.title_case: {
        " GARE du  nord ": "Gare Du  Nord",
        "l'ORME-sur-mer": "L'orme-sur-mer",
        "élan": "Élan",
        "": "",
    },
    text.stated: {" a ": "a", " NaN ": None, "  ": None, "\t": "\t", None: None},
    clock.service_day: {
        " 20250228 ": date(2025, 2, 28),
        "20250229": None,
        "2025011": None,
        "00000101": None,
    },
    clock.is_night_time: {
        "19:59:59": False,
        "20:00": True,
        "5:59": True,
        "6:00": False,
        "29:00": True,
        "x": False,
        None: False,
    },
    countries.country_code: {
        " fr ": "FR",
        "POL": "POL",
        "Czech__Republic.": "CZ",
        "great-britain": "GB",
        "Suède": None,
        "": None,
    },
    countries.country_name: {"DE": "Germany", "UK": "Great Britain", "XX": "XX"},
    services.service_class: {
        "RER TGV": "TGV",
        "Winterthur": "TER",
        "service": "ICE",
        "Intercité": "TER",
        "Bus": None,
    },
    services.hints_at_night: {
        "Nightjet": True,
        "COUCHETTE": True,
        "day": False,
        None: False,
    },
    urls.url_file_name: {
        "http://a/b.zip?x=/y": "b.zip",
        "b.zip#z": "b.zip",
        "http://a/": "",
    },
    urls.looks_like_feed: {"a/B.ZIP": True, "a/GTFS/x": True, "a.zip?x": False},
    names.name_key: {
        "Gare de Zelwöeux (old)": "zelwoeux",
        "ZELWÖEUX Station platform 2\xa0": "zelwoeux",
        "Łodzstraße": "lodzstrase",
        "LODZSTRASSE": "lodzstrase",
        "Stationsweg 11": "stationsweg 11",
        "nan": None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    cases = TEXT_CASES[function]
    assert (
        dict(
            zip(
                cases,
                evaluate(spark, function, [(value,) for value in cases], "string"),
            )
        )
        == cases
    )


def test_time_parsing_matches_reference_on_edge_cases(spark):
    hours = [
        "",
        "0",
        "8",
        "08",
        " 8",
        "23",
        "24",
        "47",
        "100",
        "1000",
        "1a",
        "é",
        "+8",
        "::",
    ]
    fields = ["", "5", "05", "59", "60", "5 ", " 5", "x5", "05\n"]
    time_strings = [
        ":".join(parts)
        for count in (0, 1, 2)
        for parts in itertools.product(hours, *[fields] * count)
    ]

    def parse_with_python(value: str) -> dict:
        match = re.fullmatch(
            r"([0-9]{1,3}):([0-5]?[0-9])(?::([0-5]?[0-9]))?", value.strip(" ")
        )
        if not match:
            return {"col1": value.strip(" ") or None, "col2": None, "col3": 0}
        h, m, s = (int(part or 0) for part in match.groups())
        return {
            "col1": f"{h % 24:02}:{m:02}:{s:02}",
            "col2": 3600 * h + 60 * m + s,
            "col3": h // 24,
        }

    def parse_with_spark(column):
        return F.struct(
            clock.clock_time(column),
            clock.service_seconds(column),
            clock.day_offset(column),
        )

    assert evaluate(
        spark, parse_with_spark, [(value,) for value in time_strings], "string"
    ) == list(map(parse_with_python, time_strings))


def test_negative_zero_is_normalized(spark):
    assert math.copysign(1, *evaluate(spark, text.number, [("-0,0",)], "string")) == 1


def test_timestamp_to_date_uses_utc(spark):
    assert evaluate(
        spark,
        clock.utc_day,
        [(utc_timestamp(3, 1, 23),), (utc_timestamp(3, 2),)],
        "timestamp",
    ) == [
        date(2025, 3, 1),
        date(2025, 3, 2),
    ]


def test_basic_and_strict_coordinate_validation(spark):
    points = [
        (0.0, 15.0),
        (15.0, 0.0),
        (91.0, 1.0),
        (None, 20.0),
        (math.nan, 20.0),
        (9.9, -9.9),
        (10.0, 9.9),
        (-90.0, 180.0),
    ]
    assert (
        evaluate(spark, geo.is_valid_point, points, "double double")
        == [False] * 5 + [True] * 3
    )
    assert (
        evaluate(spark, geo.is_strict_point, points, "double double")
        == [False] * 6 + [True] * 2
    )


def test_distance_is_symmetric_and_handles_identical_and_antipodal_points(spark):
    pairs = [
        (48.85, 2.35, 52.5, 13.4),
        (1.0, 1.0, 1.0, 1.0),
        *((lat / 7, 10.0, -lat / 7, -170.0) for lat in range(600)),
    ]
    distances = evaluate(spark, geo.great_circle_km, pairs, "double " * 4)
    assert distances == evaluate(
        spark,
        geo.great_circle_km,
        [(*pair[2:], *pair[:2]) for pair in pairs],
        "double " * 4,
    )
    assert distances == pytest.approx(
        [great_circle_km(pair[:2], pair[2:]) for pair in pairs], abs=1e-3
    )
    assert evaluate(
        spark, geo.great_circle_km, [(None, 1.0, 2.0, 3.0)], "double " * 4
    ) == [None]


def test_to_grid_rounds_decimal_ties_away_from_zero(spark):
    assert evaluate(
        spark,
        geo.to_grid,
        [(48.00005,), (-48.00005,), (1.00015,), (-0.00004,)],
        "double",
    ) == [480001, -480001, 10002, 0]


def test_padded_country_bounding_boxes_are_inclusive(spark):
    stops = [
        ("FR", 52.2, 10.4),
        ("FR", 40.5, -6.1),
        ("FR", 52.2001, 2.0),
        ("FR", None, 2.0),
        ("HU", None, None),
    ]
    assert evaluate(
        spark, countries.plausible_country, stops, "string double double"
    ) == ["FR", "FR", None, None, "HU"]


def test_uses_first_matching_emission_factor(spark):
    vehicles = [
        ("avion", "TGV", None),
        ("train", "RER", 101),
        ("train", "RER", 102),
        ("train", "x", 109),
        ("train", None, None),
    ]
    trips = make_df(
        spark,
        [(n, *vehicle) for n, vehicle in enumerate(vehicles)],
        "n int, transport_type string, specificite string, train_type int",
    )
    emissions = trips.withColumn("distance_km", F.lit(100.0)).select(
        "n", services.estimated_co2_kg(TransportSettings())
    )
    assert [kg for _, kg in sorted_rows(emissions)] == pytest.approx(
        [10.08, 0.29, 0.9, 2.77, 0.9]
    )


def test_parse_int_ranges():
    assert parse_int_ranges(" 2, 102-100 ,,2") == [2, 100, 101, 102]
    assert parse_int_ranges("") == []
    with pytest.raises(ValueError, match="rail"):
        parse_int_ranges("2,rail")
