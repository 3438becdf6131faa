"""End-to-end CLI tests, from input files to searches on the published mart."""

import pyarrow.parquet as pq
import pytest

from milepost import cli
from tests.support import (
    make_feed,
    make_feed_members,
    sorted_rows,
    write_tables,
    make_zip,
)


@pytest.fixture
def command(spark, tmp_path_factory):
    def run(*args):
        output = tmp_path_factory.mktemp("output") / "result"
        cli.main(["--output", str(output), *map(str, args)], spark)
        return pq.read_table(output) if output.exists() else None

    return run


def test_every_search_runs_on_a_mart_built_from_tables(command, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        make_feed(1, {"T": "Alder Elm"}),
        {"country_ref": [("FR", "France", None, None, "T")]},
    )
    command(
        "transport",
        "--data",
        data_dir,
        "--mart-folder",
        tmp_path / "transport",
        "--min-distance-km",
        5,
    )
    command(
        "rail",
        "--data",
        data_dir,
        "--mart-folder",
        tmp_path / "rail",
        "--min-distance-km",
        5,
        "--trip-stops",
    )
    for name in cli.SEARCHES:
        mart_dir = tmp_path / ("rail" if name.startswith("rail-") else "transport")
        assert command("search", name, "--mart-folder", mart_dir).num_rows, name
    assert not command(
        "search", "trips", "--mart-folder", tmp_path / "transport", "--is-night"
    ).num_rows


def test_builds_marts_from_archives_and_extracted_feeds(command, tmp_path):
    archive_dir = tmp_path / "inbox"
    extracted_dir = tmp_path / "unpacked"
    archive_dir.mkdir()
    extracted_dir.mkdir()
    (archive_dir / "owl.zip").write_bytes(
        make_zip(make_feed_members({"train": "Alder Birch"}))
    )
    (archive_dir / "coach.zip").write_bytes(
        make_zip(make_feed_members({"bus": "Alder Dale"}, route_type="3"))
    )
    for name, text in make_feed_members({"T": "Cedar Dale"}).items():
        (extracted_dir / name).write_text(text)

    command(
        "transport-files",
        f"{archive_dir}|fr",
        f"{extracted_dir}|DE",
        "--mart-folder",
        tmp_path / "transport",
    )
    stations = command("search", "stations", "--mart-folder", tmp_path / "transport")
    assert sorted_rows(stations, "station_name", "pays") == [
        ("Alder", "FR"),
        ("Birch", "FR"),
        ("Cedar", "DE"),
        ("Dale", "DE"),
    ]

    command(
        "rail-archives",
        archive_dir,
        "--country",
        "FR",
        "--route-types",
        "2,100-117",
        "--mart-folder",
        tmp_path / "rail",
    )
    trips = command(
        "search", "rail-trips", "--mart-folder", tmp_path / "rail", "--country", "fr"
    )
    assert sorted_rows(trips, "operator", "trip_id") == [("owl", "train")]


def test_query_and_sources_subcommands(command, tmp_path):
    data_dir = write_tables(tmp_path, make_feed(1, {"T": "Alder Birch"}))
    assert sorted_rows(
        command("query", "trip_endpoints", "--data", data_dir), "trip_id", "calls"
    ) == [("T", 2)]
    assert command("sources", "--data", data_dir, "--countries", "FR").num_rows == 1
    assert (
        command("sources", "--data", data_dir, "--countries", "DE", "IT").num_rows == 0
    )
