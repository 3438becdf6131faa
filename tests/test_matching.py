"""Tests for station matching on synthetic stops with known ground-truth stations."""

import math
import re
from collections import Counter

from milepost.queries.timetables import station_fuzzy_matching
from tests.support import utc_timestamp, group_by_label, sorted_rows, write_tables

# Maps each station to its (name, latitude, longitude) in each feed that lists it.
STATIONS = {
    "spellings": [
        ("Zelwöeux Central", "45.6363", "4.0088"),
        ("Zelwöeux Central", "45.6363", "4.0088"),
        ("ZELWÖEUX CENTRAL ", "45,6365", "4,0091"),
        ("Gare de Zelwoeux Central (old)", "45.6370", "4.0080"),
        ("Zelweux Central Station", "45.6360", "4.0090"),
        ("Zelwoeux Cantral", "45.6361", "4.0085"),
        ("nan", "45.6363", "4.0088"),
    ],
    "next door": [
        ("Zelwöeux Central Ost", "45.6364", "4.0089"),
        ("Zelwoeux Central Ost", "45.6366", "4.0089"),
    ],
    "also next door": [("Zelwöeux Central Est", "45.6367", "4.0089")],
    "broken points": [
        ("Maboustraße", "48.4162", "2.7832"),
        ("MABOUSTRASSE", "2.7832", "48.4162"),
        ("Maboustraße", "8.4163", "2.7832"),
        ("Maboustraße", "48416200", "2783200"),
        ("Maboustraße", "0", "0"),
        ("Maboustraße", None, "n/a"),
    ],
    "French namesake": [
        ("University", "47.0", "1.0"),
        ("University", "1.0", "47.0"),
        ("University", "", ""),
    ],
    "Polish namesake": [("University", "52.0", "20.0")],
    "western harbour": [("Harbour", "48.0", "-4.0")],
    "southern harbour": [("Harbour", "43.0", "5.0")],
    "either harbour": [("Harbour", "0", "0")],
    "nothing known": [(None, None, None)],
    "nothing known either": [(None, None, None)],
}


def test_matches_variants_without_merging_distinct_stations_with_same_name(
    spark, tmp_path
):
    stops = [
        (feed_id, station, *stop)
        for station, variants in STATIONS.items()
        for feed_id, stop in enumerate(variants)
    ]
    feeds = [
        (feed_id, "url", "operator", "FR", "zip", utc_timestamp(1))
        for feed_id in range(10)
    ]
    matched = station_fuzzy_matching(
        spark, write_tables(tmp_path, {"gtfs_stops": stops, "feeds": feeds})
    ).toArrow()

    assignments = sorted_rows(matched, "feed_id", "stop_id", "station_id")
    assert len(assignments) == len(stops)
    assert group_by_label(
        (stop[:2], stop[2]) for stop in assignments
    ) == group_by_label((stop[:2], stop[1]) for stop in stops)
    station_attributes = sorted_rows(
        matched,
        "station_id",
        "station_name",
        "station_lat",
        "station_lon",
        "station_feeds",
    )
    assert ("0:spellings", "Zelwöeux Central", 45.6363, 4.0088, 7) in station_attributes
    assert ("0:broken points", "Maboustraße", 48.4162, 2.7832, 6) in station_attributes


def test_every_dirty_stop_gets_exactly_one_station(spark, dirty_dir):
    assignments = sorted_rows(
        station_fuzzy_matching(spark, dirty_dir), "feed_id", "stop_id", "station_id"
    )
    stops = (
        spark.read.parquet(f"{dirty_dir}/gtfs_stops.parquet")
        .select("feed_id", "stop_id")
        .dropna()
        .distinct()
    )
    assert [stop[:2] for stop in assignments] == sorted_rows(stops)
    assert all(station_id for *_, station_id in assignments)


def test_pairwise_precision_and_recall_on_the_sample(spark, sample_dir):
    # Three stop ID formats in the sample embed the ground-truth place ID. The others are serial numbers.
    place_id_pattern = re.compile(r"(?:Area:[A-Z]*|[a-z]+:\d+:|8(?=\d{6}))0*(\d+)")
    matched = sorted_rows(
        station_fuzzy_matching(spark, sample_dir), "stop_id", "station_id"
    )
    labelled = [
        (place_match[1], station_id)
        for stop_id, station_id in matched
        if (place_match := place_id_pattern.match(stop_id))
    ]

    def count_pairs(labels):
        return sum(math.comb(count, 2) for count in Counter(labels).values())

    true_pairs, predicted_pairs = map(count_pairs, zip(*labelled))
    assert len(labelled) > 3000
    assert (
        count_pairs(labelled) / predicted_pairs >= 0.98
        and count_pairs(labelled) / true_pairs >= 0.95
    )
