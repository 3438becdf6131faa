"""Streaming results must match batch results regardless of input order, micro-batch boundaries or crashes."""

import random
from collections import Counter
from unittest import mock

import pyarrow.parquet as pq
import pytest

from milepost.folders import Folder
from milepost.operators.lineage import get_shared_folder
from milepost.queries.inputs import input_file_triage
from milepost.queries.statements import SQL_FOLDER, load_statements
from milepost.queries.streams import stream_archive_intake
from milepost.sources.tables import Tables
from milepost.streaming import aggregates, archives
from milepost.streaming.feeds import FeedStream
from tests import support, unpacked
from tests.support import utc_timestamp, make_feed_members, sorted_rows, make_zip

STREAMS = {
    "stream_trip_endpoints": (
        "gtfs_stop_times",
        lambda stream_df, _, output_dir: aggregates.trip_endpoints(
            stream_df, output_dir
        ),
    ),
    "stream_flight_emissions": (
        "flights",
        lambda stream_df, static_tables, output_dir: aggregates.flight_emissions(
            stream_df, static_tables.airports, output_dir
        ),
    ),
    "stream_air_links_upsert": (
        "flights",
        lambda stream_df, static_tables, output_dir: aggregates.air_links(
            stream_df, static_tables.airports, output_dir
        ),
    ),
    "stream_feed_staging": (
        "feeds",
        lambda stream_df, static_tables, output_dir: FeedStream(
            stream_df, static_tables.folder.path, output_dir
        ),
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_out_of_order_input_and_replay(
    spark, dirty_dir, tmp_path, name
):
    table_name, build_stream = STREAMS[name]
    source_table = pq.read_table(f"{dirty_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(8).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    input_dir = tmp_path / f"{table_name}.parquet"
    output_dir = tmp_path / "target"
    input_dir.mkdir()

    def run_stream():
        stream = build_stream(
            Tables(spark, str(tmp_path)).stream(table_name, files_per_batch=1),
            Tables(spark, dirty_dir),
            str(output_dir),
        )
        stream.start().awaitTermination()
        return stream.read()

    for batch_index in range(2):
        pq.write_table(
            source_table.take(shuffled_indices[batch_index::3]),
            input_dir / f"{batch_index}.parquet",
        )
    with support.crash_after_publishing(2):
        run_stream()
    pq.write_table(
        source_table.take(shuffled_indices[2::3]), input_dir / "late.parquet"
    )
    run_stream()
    loads_before_rerun = sorted((output_dir / "_loads").iterdir())
    support.assert_same_rows(
        run_stream().toArrow(),
        support.run_sql(dirty_dir, load_statements(SQL_FOLDER)[name]),
    )
    assert sorted((output_dir / "_loads").iterdir()) == loads_before_rerun


def test_intake_counts_each_delivery_once_and_extracts_only_new_content(
    spark, tmp_path
):
    short_zip, long_zip, reordered_zip = (
        make_zip(make_feed_members({"T": stops}))
        for stops in ("Alder Birch", "Alder Birch Cedar", "Birch Cedar Alder")
    )
    batches = [
        [
            (1, "input", "a.zip", utc_timestamp(2), short_zip),
            (2, "input", "b.ZIP", utc_timestamp(1), long_zip),
            (3, "input_list", "c.zip", utc_timestamp(1), b""),
        ],
        [
            (4, "input", "a.zip", utc_timestamp(2), short_zip),
            (5, "input", "b.ZIP", utc_timestamp(1), b"?" * len(long_zip)),
        ],
        [
            (6, "input", "a.zip", utc_timestamp(1), reordered_zip),
            (7, "input", "d.zip", utc_timestamp(1), None),
        ],
    ]
    extracted_ids = []

    def ingest_batch(batch_index):
        support.write_table(
            tmp_path / "source_files.parquet" / f"{batch_index}.parquet",
            "source_files",
            batches[batch_index],
        )
        stream = archives.ArchiveIntake(
            Tables(spark, str(tmp_path)).stream("source_files"),
            str(tmp_path / "intake"),
        )
        stream.start().awaitTermination()
        return stream.read()

    def triage_spy(files_df, original_triage=archives.triage):
        extracted_ids.extend(file_id for (file_id,) in sorted_rows(files_df, "file_id"))
        return original_triage(files_df)

    scratch_dir = Folder(spark, get_shared_folder(spark))
    initial_scratch_entries = set(scratch_dir.names())
    with mock.patch.object(archives, "triage", triage_spy):
        ingest_batch(0)
        with support.crash_before_publishing(2, "/register"):
            ingest_batch(1)
        register_df = ingest_batch(2)
    assert sorted_rows(register_df.drop("modified_at")) == [
        ("a.zip", 4, "feed", 2, 3, 2),
        ("b.ZIP", 5, "corrupt", 0, 2, 1),
        ("d.zip", 7, "empty", 0, 1, 1),
    ]
    # The duplicate (4) and stale (6) deliveries are never opened; 5 is reprocessed because the crash lost its result.
    assert extracted_ids == [1, 2, 5, 5, 7]
    assert set(scratch_dir.names()) <= initial_scratch_entries


def test_intake_of_sample_archives_matches_reference(spark, sample_dir):
    zip_files = [
        file
        for file in unpacked.deliveries(sample_dir)
        if file.path.lower().endswith(".zip")
    ]
    verdict_by_file_id = dict(
        sorted_rows(input_file_triage(spark, sample_dir), "file_id", "verdict")
    )
    delivery_counts = Counter(file.path for file in zip_files)
    version_counts = Counter(
        path
        for path, *_ in {
            (file.path, file.modified_at, len(file.content or b""))
            for file in zip_files
        }
    )
    assert sorted_rows(stream_archive_intake(spark, sample_dir)) == sorted(
        (
            file.path,
            file.file_id,
            file.modified_at,
            verdict_by_file_id[file.file_id],
            len(file.table("stop_times")),
            delivery_counts[file.path],
            version_counts[file.path],
        )
        for file in unpacked.latest_per_path(zip_files)
    )
