"""Tests for the rail job, feed staging and archive staging."""

import os
from unittest import mock

import pytest
from milepost.jobs import staging
from milepost.queries.rail import rail_stage_archives
from milepost.queries.statements import SQL_FOLDER, load_statements
from milepost.sources.tables import Tables
from tests import support, unpacked
from tests.support import (
    utc_timestamp,
    make_feed,
    make_feed_members,
    sorted_rows,
    write_tables,
    make_zip,
)


@pytest.fixture
def tables(spark, tmp_path_factory):
    return lambda *feeds: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), *feeds)
    )


def test_newer_download_replaces_only_its_own_source(spark, tables, tmp_path):
    staging_area = staging.FeedStaging(spark, str(tmp_path))
    initial_feeds = [
        make_feed(feed_id, {f"T{feed_id}": "Alder Birch"}, url, utc_timestamp(2))
        for feed_id, url in enumerate("abc", 1)
    ]
    staging_area.stage(tables(*initial_feeds).timetable, None)
    incoming_feeds = [
        make_feed(4, {"T4": "Alder Cedar"}, "a", utc_timestamp(2)),
        make_feed(5, {}, "b", utc_timestamp(3)),
        make_feed(6, {"stale": "Alder Dale"}, "c", utc_timestamp(1)),
    ]
    statuses = staging_area.stage(
        tables(
            *initial_feeds, *incoming_feeds, make_feed(7, {"T7": "Birch Dale"}, "d")
        ).timetable,
        None,
    )

    assert sorted_rows(statuses, "url", "status") == [
        ("a", "replaced"),
        ("b", "replaced"),
        ("c", "reused"),
        ("d", "added"),
    ]
    assert sorted_rows(staging_area.segments(), "url", "trip_id") == [
        ("a", "T4"),
        ("c", "T3"),
        ("d", "T7"),
    ]
    assert sorted_rows(staging_area.summary(), "feed_id", "segments") == [
        (3, 1),
        (4, 1),
        (5, 0),
        (7, 1),
    ]
    assert len(list(tmp_path.glob("segments/load_no=2/source_key=*"))) == 2
    assert (
        len(
            {
                os.path.dirname(file)
                for file in staging_area.segments().inputFiles()
                if "source_key=" in file
            }
        )
        == 3
    )


def test_staging_resumes_unfinished_sources_after_crash(spark, tables, tmp_path):
    staging_area = staging.FeedStaging(spark, str(tmp_path))
    timetable = tables(
        *(make_feed(feed_id, {"T": "Alder Birch"}) for feed_id in (1, 2, 3))
    ).timetable
    with support.crash_before_publishing(2):
        staging_area.stage(timetable, None, calls_per_load=5)
    assert sorted_rows(staging_area.segments(), "feed_id") == [(1,), (2,)]
    assert sorted_rows(staging_area.stage(timetable, None), "feed_id", "status") == [
        (1, "reused"),
        (2, "reused"),
        (3, "added"),
    ]
    assert sorted_rows(staging_area.segments(), "feed_id") == [(1,), (2,), (3,)]


def test_only_changed_archives_are_unpacked_again(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    (input_dir / "deep" / "er").mkdir(parents=True)
    (input_dir / "deep" / "er" / "owl.v2.ZIP").write_bytes(
        make_zip(make_feed_members({"kept": "Alder Birch"}))
    )
    (input_dir / "lark.zip").write_bytes(
        make_zip(make_feed_members({"old": "Alder Cedar"}))
    )
    (input_dir / "broken.zip").write_bytes(b"made-up error page")
    (input_dir / "notes.txt").write_text("not an archive")
    staging_area = staging.ArchiveStaging(spark, str(tmp_path / "staging"))
    staging_area.stage_folder(str(input_dir), "FR")
    assert sorted_rows(staging_area.segments(), "operator", "country", "trip_id") == [
        ("lark", "FR", "old"),
        ("owl.v2", "FR", "kept"),
    ]

    (input_dir / "lark.zip").write_bytes(
        make_zip(make_feed_members({"new": "Alder Cedar"}))
    )
    os.utime(input_dir / "lark.zip", (2e9, 2e9))
    unpack_calls = []

    def spy_unpack(files, original_unpack=staging.unpack):
        unpack_calls.append(
            [os.path.basename(path) for (path,) in sorted_rows(files, "path")]
        )
        assert "content" not in files.columns
        return original_unpack(files)

    with mock.patch.object(staging, "unpack", spy_unpack):
        for _ in range(2):
            staging_area.stage_folder(str(input_dir), "DE")
    assert unpack_calls == [["lark.zip"]]
    assert sorted_rows(staging_area.segments(), "operator", "country", "trip_id") == [
        ("lark", "DE", "new"),
        ("owl.v2", "DE", "kept"),
    ]
    assert [
        path.split("/")[-1] for _, path in sorted_rows(staging_area.unreadable())
    ] == ["broken.zip"]


def test_sample_archives_produce_same_segments_as_unpacked_tables(
    spark, sample_dir, tmp_path
):
    files = unpacked.latest_per_path(
        [
            file
            for file in unpacked.deliveries(sample_dir)
            if file.path.lower().endswith(".zip")
        ]
    )
    expected = support.run_sql(
        unpacked.write_as_tables(tmp_path, files, "FR"),
        load_statements(SQL_FOLDER)["rail_segments"],
    )
    assert expected.num_rows
    support.assert_same_rows(
        rail_stage_archives(spark, sample_dir).toArrow(),
        expected.rename_columns({"feed_id": "file_id"}),
    )
