"""Tests for reading archives, workbooks, unpacked feeds, flight lists and text lists. All corrupt files are synthetic."""

import random
import re
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from milepost.jobs import landing
from milepost.queries import inputs
from milepost.sources import archives
from milepost.sources.files import list_files, split_files
from milepost.sources.flight_files import read_flight_lists
from milepost.sources.gtfs import GTFS_COLUMNS, REQUIRED_TABLES
from milepost.sources.triage import triage
from milepost.sources.unpack_tasks import CSV, RECORDS_PER_CHUNK
from tests.support import (
    configured,
    make_delivered_files,
    make_feed_members,
    make_df,
    make_parquet,
    sorted_rows,
    make_workbook,
    write_files,
    make_zip,
)
from tests.unpacked import (
    select_by_header,
    get_current_deliveries,
    deliveries,
    parse_csv,
)

# Lower the size limits so a file of a few kilobytes fits in neither a single binary value nor a single partition.
HUGE_FILE_CONF = {
    "spark.sql.sources.binaryFile.maxLength": "100",
    "spark.sql.files.maxPartitionBytes": "1k",
}
FEED = make_feed_members({"T1": "Alder Birch"})
FLIGHT_HEADER = b"Origin_Lat,origin_lng,to_lat,to_lon"


def test_sample_archives_match_reference_parser(spark, sample_dir):
    files = deliveries(sample_dir)
    members = [
        (
            file.file_id,
            name,
            len(data),
            ",".join((parse_csv(data) or [[]])[0]),
            len(parse_csv(data)[1:]),
        )
        for file in files
        for name, data in (file.members() or {}).items()
    ]
    assert sorted_rows(inputs.archive_members(spark, sample_dir)) == sorted(members)
    for query, table in (
        (inputs.archive_stops, "stops"),
        (inputs.archive_tables_load, "stop_times"),
    ):
        assert Counter(sorted_rows(query(spark, sample_dir))) == Counter(
            record for file in files for record in file.table(table)
        )


def test_sample_folders_match_reference_parser(spark, sample_dir):
    files = get_current_deliveries(sample_dir)
    expected = Counter(
        (folder, *record)
        for folder in {path.rpartition("/")[0] for path in files}
        if all(f"{folder}/{table}.txt" in files for table in REQUIRED_TABLES)
        for record in select_by_header(
            parse_csv(files[f"{folder}/stops.txt"].content), GTFS_COLUMNS["stops"]
        )
    )
    assert (
        expected
        and Counter(sorted_rows(inputs.feed_folders_load(spark, sample_dir)))
        == expected
    )


def test_sample_workbook_times_are_not_read_as_day_fractions(spark, sample_dir):
    stop_times = sorted_rows(
        inputs.workbook_tables_load(spark, sample_dir), "arrival_time", "departure_time"
    )
    assert stop_times and not [
        time
        for row in stop_times
        for time in row
        if re.fullmatch(r"\d*\.\d{3,}", time or "")
    ]


def test_sample_flight_lists_load_all_records(spark, sample_dir):
    verdicts = dict(
        sorted_rows(inputs.input_file_triage(spark, sample_dir), "file_id", "verdict")
    )
    files = deliveries(sample_dir)
    expected = Counter(
        {
            file.file_id: len(parse_csv(file.content)) - 1
            for file in files
            if verdicts[file.file_id] == "flights"
        }
    )
    assert len(verdicts) == len(files)
    assert (
        expected
        and Counter(
            file_id
            for file_id, *_ in sorted_rows(inputs.flight_csv_trips(spark, sample_dir))
        )
        == expected
    )


def test_triage_classifies_every_file(spark):
    valid_zip = make_zip({**FEED, "agency.txt": "surplus member"})
    cases = [
        ("a.zip", None, "empty", None),
        ("a.csv", b"", "empty", None),
        ("a.ZIP", valid_zip, "feed", None),
        ("named.csv", valid_zip, "feed", None),
        ("cut.zip", valid_zip[:-30], "corrupt", None),
        ("checksum.zip", valid_zip.replace(b"surplus", b"damaged"), "corrupt", None),
        ("page.zip", b"<html>", "corrupt", None),
        (
            "part.bin",
            make_zip({"x/stops.txt": "", "Routes.txt": ""}),
            "incomplete",
            "routes.txt,stop_times.txt,trips.txt",
        ),
        (
            "bare.zip",
            make_zip({}),
            "incomplete",
            "routes.txt,stop_times.txt,stops.txt,trips.txt",
        ),
        ("f.CSV", b"\xef\xbb\xbf" + FLIGHT_HEADER, "flights", None),
        ("g.csv", b"origin_lat,to_lat\n\xff\x00", "no_coordinates", None),
        ("live.pb", b"\x00\x01", "unsupported", None),
    ]
    actual = sorted_rows(
        triage(make_delivered_files(spark, *(case[:2] for case in cases))),
        "file_id",
        "verdict",
        "missing",
    )
    assert [row[1:] for row in actual] == [case[2:] for case in cases]


def test_archive_members_are_parsed_by_header_regardless_of_quoting(spark):
    header = b'\xef\xbb\xbf"stop_name",extra,stop_id,stop_name\r\n'
    stops_csv = (
        header + b'"A, ""B""\r\nC",x, 1 ,second\r\n\r\n""\r\nbad \xff,,2,,surplus'
    )
    files = make_delivered_files(
        spark,
        (
            "a.zip",
            make_zip({"stops.txt": "stop_id\nearlier", "nested/stops.txt": stops_csv}),
        ),
    )
    expected = [(" 1 ", 'A, "B"\r\nC', None), ("2", "bad �", None), (None, None, None)]
    tables = archives.unpack(files).tables
    assert sorted_rows(tables["stops"], "stop_id", "stop_name", "stop_lat") == expected
    assert tables["calendar_dates"].isEmpty()
    assert sorted_rows(archives.list_members(files)) == [
        (1, "stops.txt", len(stops_csv), "stop_name,extra,stop_id,stop_name", 3)
    ]


def test_large_members_and_fields_are_not_truncated(spark):
    row_count = 25 * RECORDS_PER_CHUNK + 1
    long_name = "n" * 300_000
    stops_csv = (
        "\n".join(["stop_id,stop_name", *map(str, range(row_count))]) + f",{long_name}"
    )
    # The corruption in the second archive is detected only after most of its records have been read.
    valid_zip = make_zip({"stops.txt": stops_csv})
    files = make_delivered_files(
        spark, ("a.zip", valid_zip), ("b.zip", valid_zip.replace(b"n" * 9, b"m" * 9, 1))
    )
    stops = archives.unpack(files).tables["stops"]
    assert sorted_rows(
        stops.agg(F.count("*"), F.count_distinct("stop_id"), F.max("stop_name"))
    ) == [(row_count, row_count, long_name)]


def test_flight_lists_use_preferred_column_alias_and_fill_defaults(spark):
    files = make_delivered_files(
        spark,
        (
            "full.csv",
            FLIGHT_HEADER
            + b',from,ORIGIN,to,carrier,origin_iso\n"48,5",2,x,4,worse, Alder ,,Owl Air, ',
        ),
        ("bare.csv", FLIGHT_HEADER + b"\n1,2,3,4"),
        ("useless.csv", b"origin,to\na,b"),
    )
    assert sorted_rows(read_flight_lists(files)[0]) == [
        (1, "Owl Air", " Alder ", 48.5, 2.0, " ", None, None, 4.0, None),
        (2, "Avion", "Unknown", 1.0, 2.0, None, "Unknown", 3.0, 4.0, None),
    ]
    files_with_country = files.withColumn(
        "country", F.expr("IF(file_id = 1, 'DE', NULL)")
    )
    assert sorted_rows(
        read_flight_lists(files_with_country, "FR")[0],
        "departure_country",
        "arrival_country",
    ) == [
        ("DE", "DE"),
        ("FR", "FR"),
    ]


def test_workbooks_are_detected_by_content_and_time_cells_are_formatted(
    spark, tmp_path
):
    stop_times = [
        ["trip_id", "stop_id", "stop_sequence", "arrival_time"],
        ["T <1>", None, 7.0, timedelta(hours=21)],
        [],
        [" T2", 1e-7, 48.1, timedelta(hours=25, minutes=30)],
    ]
    partial_sheets = {
        "GTFS Stop-Times.txt": stop_times,
        "stoptimes": [["trip_id"], ["second sheet"]],
        "Notes": [["x"]],
    }
    files = make_delivered_files(
        spark,
        (
            "night.bin",
            make_workbook({**partial_sheets, "Route": [], "trips": [], "_stops_": []}),
        ),
        ("partial.XLSX", make_workbook(partial_sheets)),
        ("damaged.xlsx", make_zip({"xl/workbook.xml": "<"})),
        ("feed.zip", make_zip(FEED)),
    )
    landed = landing.land_workbooks(files, str(tmp_path))
    assert sorted_rows(landed.read("stop_times")) == [
        (1, " T2", "0.0000001", "48.1", "25:30:00", None),
        (1, "T <1>", None, "7", "21:00:00", None),
    ]
    assert sorted_rows(landed.read("skipped"), "path", "verdict", "missing") == [
        ("damaged.xlsx", "corrupt", None),
        ("partial.XLSX", "incomplete", "routes.txt,stops.txt,trips.txt"),
    ]


def test_large_feed_reads_identically_zipped_unpacked_and_nested(spark, tmp_path):
    rng = random.Random(1)
    names = [
        '"Alder\nNorth"',
        '"A, ""B""\r\n\r\n"',
        '5" gauge',
        '""',
        "é",
        '"\n"',
        '"long' + ",x\n" * 900 + '"',
    ]
    stops_csv = '\ufeff"stop_id",stop_name\r\n' + "".join(
        f"{i},{rng.choice(names)}\r\n" for i in range(60)
    )
    members = {**FEED, "stops.txt": stops_csv + "".join(rng.choices('",\n\rx', k=9000))}
    folders = ("first feed", "first feed/100% in/side é")
    contents = {
        f"{folder}/{name}": text for folder in folders for name, text in members.items()
    }
    root = write_files(
        tmp_path / "in",
        {**contents, "feed.zip": make_zip(members), "part/trips.txt": "trip_id\nT"},
    )
    with configured(spark, HUGE_FILE_CONF):
        files = list_files(spark, root)
        assert (
            split_files(
                files.filter(F.col("path").endswith("feed/stops.txt")), CSV
            ).count()
            > 5
        )
        archive_rows = sorted_rows(
            archives.unpack(files).tables["stops"], *GTFS_COLUMNS["stops"]
        )
        landed = landing.land_feed_folders(files, str(tmp_path / "out"))
    assert "Alder\nNorth" in {name for _, name, *_ in archive_rows}
    for folder in folders:
        assert (
            sorted_rows(
                landed.read("stops").filter(F.col("folder").endswith(folder)),
                *GTFS_COLUMNS["stops"],
            )
            == archive_rows
        )
    assert sorted_rows(landed.read("skipped"), "missing") == [
        ("routes.txt,stop_times.txt,stops.txt",)
    ]


def test_parquet_flight_schemas_are_validated_per_file(spark, tmp_path):
    airports = [(code, "50", "4", "FR") for code in ("AAAA", "BBBB")]
    airports = make_df(
        spark, airports, "icao string, lat string, lon string, country string"
    )
    route_columns = {"ADEP": ["AAAA"] * 300, "ades": [" bbbb"] * 300}
    contents = {
        "bare.PARQUET": make_parquet(20, **route_columns, extra=[[1]] * 300),
        "full.parquet": make_parquet(
            **route_columns,
            carrier=["worse"] * 300,
            Operator=["OWL", None, "OWL"] * 100,
            icao_aircraft_class=["L2J", "L2J", None] * 100,
        ),
        "other.parquet": make_parquet(adep=["AAAA"]),
        "cut.parquet": make_parquet(**route_columns)[:-20],
    }
    with configured(spark, HUGE_FILE_CONF):
        files = list_files(spark, write_files(tmp_path / "in", contents))
        landed = landing.land_flight_tables(files, airports, str(tmp_path / "out"))
    assert sorted_rows(landed.read("flights").groupBy("specificite").count()) == [
        ("Avion", 300),
        ("OWL", 100),
    ]
    assert sorted_rows(landed.read("skipped"), "verdict") == [
        ("corrupt",),
        ("no_airports",),
    ]
