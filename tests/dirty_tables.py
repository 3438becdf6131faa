"""Small, randomly generated test tables with a high rate of malformed values, edge cases and ties."""

import random
from datetime import timedelta
from pathlib import Path

from tests.support import utc_timestamp, write_tables

BLANKS = [None, "", "  "]
NAMES = [
    *(
        "Alder Central",
        "ALDER CENTRAL",
        " alder central ",
        "Birch-on-Sea",
        "l'orme",
        "Čedar",
        "Čedar",
        "Dale",
    ),
    *(
        "Elm Airport",
        "Fir International",
        "Gorse ",
        "\U0001f686 halt",
        "～ halt",
        "nan",
        "NaN",
        "x" * 300,
    ),
    *BLANKS,
]
POINTS = [
    *[
        ("48.85", "2.35"),
        ("48.85004", "2.35"),
        ("48,85005", " 2.35005 "),
        ("48.8505", "2.3505"),
        ("52.5", "13.4"),
    ]
    * 2,
    *[
        ("45.75", "4.85"),
        ("51.5", "-0.12"),
        ("51.5", "0.00004"),
        ("41.9", "12.5"),
        ("52.2", "10.4"),
        ("40.5", "-6.1"),
    ]
    * 2,
    *[
        ("-33.9", "179.9999"),
        ("-33.9", "-179.9999"),
        ("89.9999", "10"),
        ("9.9", "9.9"),
        ("0", "20"),
        ("91", "2"),
    ],
    *[("NaN", "2"), ("1e1", "20"), (None, "2"), ("", ""), ("48.85\n", "2.35")],
]
COUNTRIES = [
    "FR",
    "FR",
    "fr",
    " DE ",
    "DE",
    "DE",
    "uk",
    "GB",
    "nan",
    "NULL",
    "Ruritania",
    *BLANKS,
]
FEED_COUNTRIES = [
    "france",
    "Deutschland",
    " czech__republic.",
    "FRA",
    "Allemagne",
    *COUNTRIES,
]
TIMES = [
    *(
        "08:00:00",
        "32:00:00",
        "8:0",
        " 8:00:00",
        "08:00:0 ",
        "21:15:30",
        "25:5",
        "05:59:59",
        "06:00",
        "120:00:00",
    ),
    *("24:00:00", "08:60:00", "0a:00:00", "08:00:00\n", " noon ", "1:2:3:4", *BLANKS),
]
AMOUNTS = [*[None] * 8, "250,5", "100", "99.9", "0", "-1", "n/a", " 700 ", "1200"]
DATES = [
    "20250101",
    "20250304",
    " 20250305 ",
    "20250630",
    "20251231",
    "20241220",
    "20260110",
    "20250230",
    "2025011",
    None,
]
ROUTE_TYPES = [
    "2",
    "2.0",
    " 101 ",
    "102",
    "105",
    "109,9",
    "117",
    "1100",
    "1107",
    "3",
    "118",
    "x",
    "4294967298",
    None,
]
LABELS = [
    "TGV inOui",
    "Winterthur",
    "Intercité",
    "INTERCITY",
    "rer B",
    "Nuit",
    "Couchette",
    "y" * 256,
    "Line 1",
    *BLANKS,
]
URLS = [
    *(
        f"https://{host}.example/{name}"
        for host in "ab"
        for name in ("latest.zip", "GTFS/", "f.csv?x=/y#z", "page")
    ),
    *("plain.gtfs", " https://a.example/latest.zip ", "nan", "NaN", *BLANKS),
]
AIRPORTS = ["AAAA", "BBBB", " cccc ", "CCCC", "DDDD", "EEEE", "FFFF", "GGG", None]


def _generate_timetables(pick, feed_ids: list[int]) -> dict:
    def make_ids(prefix: str, count: int, *dirty_ids: str) -> list:
        return [*[f"{prefix}{i}" for i in range(count)] * 3, *dirty_ids, None]

    routes = make_ids("R", 5, " R1")
    trips = make_ids("T", 30, "")
    services = make_ids("S", 4)
    stops = make_ids("P", 12, "nan", " ", " P1")
    parents = [*[None] * 60, *stops, "NAN", "gone"]
    sequences = [
        "1",
        "1",
        "2",
        " 2,0",
        "3",
        "3.9",
        "64",
        "70000",
        "-2147483648",
        "2147483648",
        "x",
        *BLANKS,
    ]
    flags = ["1", "1", "0", " 1", None]

    def make_rows(
        rows_per_feed: int, excluded_feed_id: int, row_factory
    ) -> list[tuple]:
        return [
            (feed_id, *row_factory())
            for feed_id in feed_ids
            if feed_id != excluded_feed_id
            for _ in range(rows_per_feed)
        ]

    return {
        "gtfs_routes": make_rows(
            12,
            2,
            lambda: map(
                pick, (routes, ROUTE_TYPES, LABELS, BLANKS, LABELS, AMOUNTS, AMOUNTS)
            ),
        ),
        "gtfs_trips": make_rows(
            60,
            3,
            lambda: map(pick, (trips, routes, services, LABELS, AMOUNTS, AMOUNTS)),
        ),
        "gtfs_stop_times": make_rows(
            260, 4, lambda: map(pick, (trips, stops, sequences, TIMES, TIMES))
        ),
        "gtfs_stops": make_rows(
            30,
            5,
            lambda: (
                pick(stops),
                pick(NAMES),
                *pick(POINTS),
                pick(COUNTRIES),
                pick(parents),
            ),
        ),
        "gtfs_calendar": make_rows(
            5, 6, lambda: map(pick, (services, *[flags] * 7, DATES, DATES))
        ),
        "gtfs_calendar_dates": make_rows(
            8, 7, lambda: map(pick, (services, DATES, ["1", "1", "2", "2", " 1", None]))
        ),
    }


def _generate_reference_files(pick) -> list[tuple]:
    def encode_lines(lines) -> bytes:
        return (pick(["", "﻿"]) + pick(["\n", "\r\n"]).join(lines)).encode()

    def random_url() -> str:
        return pick([*URLS, "https://c.example/latest.zip", "a|b"]) or ""

    def random_agency_row() -> str:
        return ",".join(
            map(
                pick,
                (
                    ["op1", "night", ""],
                    ['"Owl, ""the"" line"', '"two\nlines"', '""'],
                    [" fra ", "de", " "],
                ),
            )
        )

    contents = [
        *(
            (
                "input_list",
                encode_lines(
                    random_url() + pick(["", "", "|fr", " | ÉSP ", "|", "|F1"])
                    for _ in range(12)
                ),
            )
            for _ in range(3)
        ),
        (
            "ignore_list",
            encode_lines(["# comment", "", f" {URLS[3]} ", "https://feeds.example/1"]),
        ),
        ("ignore_list", None),
        (
            "night_operators",
            encode_lines(
                [
                    "agency_id,agency_name,agency_state",
                    *(random_agency_row() for _ in range(12)),
                    "",
                    "short",
                ]
            ),
        ),
        (
            "night_operators",
            encode_lines(
                [
                    "agency_url,agency_id,agency_id",
                    "https://owl.example,first,second,surplus",
                ]
            ),
        ),
        ("night_operators", None),
    ]
    return [
        (file_id, kind, f"lists/{file_id}", utc_timestamp(1), content)
        for file_id, (kind, content) in enumerate(contents)
    ]


def write_dirty_tables(output_dir: Path, seed: int) -> str:
    """Write all input tables. Some feeds are missing one GTFS file, and one has files but no ``feeds`` row."""
    pick = random.Random(seed).choice
    timestamps = [
        utc_timestamp(1, 5),
        utc_timestamp(1, 5),
        utc_timestamp(2, 10),
        utc_timestamp(3) - timedelta(microseconds=1),
        utc_timestamp(3),
        utc_timestamp(3, 2, 23),
    ]
    operators = ["AAA", "AAA", "aaa ", "BBB", " ", None]
    aircraft_classes = [*["L2J"] * 6, "l1T", "L2J\n", " L2J", "H1T", None]
    flights = [
        (
            i,
            *map(
                pick,
                ([*timestamps, None], AIRPORTS, AIRPORTS, operators, aircraft_classes),
            ),
        )
        for i in range(400)
    ]
    feed_values = (
        ["op1", "op2", "o" * 70],
        FEED_COUNTRIES,
        ["zip", "zip", "xlsx"],
        timestamps,
    )
    catalog_values = (
        *(
            ["a", " b ", "nan", None],
            ["gtfs", "GTFS", "gtfs ", None],
            ["National Railways", "db", "nan", None],
        ),
        *(
            ["True", "t", "1", " true", "False", "0", None],
            ["TGV", "City bus", ""],
            ["intercity", None],
        ),
        *(
            ["active", "Active", "old"],
            [*COUNTRIES, "it", "FI"],
            ["Town", " nan ", *BLANKS],
            URLS,
            URLS,
        ),
    )
    country_values = (
        ["France", " Germany ", "The United Kingdom", None],
        ["Allemagne", None],
        ["FRA", "", "TOOLONG", None],
    )
    return write_tables(
        output_dir,
        _generate_timetables(pick, list(range(1, 16))),
        {
            "feeds": [
                (i, f"https://feeds.example/{i % 6}", *map(pick, feed_values))
                for i in range(15)
            ],
            "flights": flights + flights[::7],
            "airports": [
                (
                    code,
                    pick(NAMES),
                    *pick(POINTS),
                    pick(["FR", "DE", "IT"] * 4 + ["fr", "US", None]),
                )
                for code in AIRPORTS * 2
            ],
            "feed_catalog": [(3 * i, *map(pick, catalog_values)) for i in range(150)],
            "country_ref": [
                ("FR", "France", "France", "FRA", "T"),
                *(
                    (code, *map(pick, (*country_values, "TF", "TF", "tF")))
                    for code in ("de", "DE", "UK", "GB", "X_LONG", None)
                ),
            ],
            "source_files": _generate_reference_files(pick),
        },
    )
