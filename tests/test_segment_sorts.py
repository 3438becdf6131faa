"""Tests for sort placement in the rail segment plans, which determines task memory usage."""

from milepost.queries.rail import rail_segments, rail_segments_valid
from tests.support import (
    make_feed,
    plan_stages,
    sorted_rows,
    sorts_while_scanning,
    write_tables,
)


def test_stop_times_are_not_sorted_in_scan_stage(spark, tmp_path):
    segments = rail_segments(
        spark, write_tables(tmp_path, make_feed(1, {"T": "Alder Birch Cedar"}))
    )
    assert not sorts_while_scanning(segments, "stop_sequence")


def test_segment_deduplication_sorts_only_after_shuffle(spark, tmp_path):
    valid_segments = rail_segments_valid(
        spark,
        write_tables(
            tmp_path, *(make_feed(feed_id, {"T": "Alder Birch"}) for feed_id in (1, 2))
        ),
    )
    assert sorted_rows(valid_segments, "feed_id") == [(1,)]
    group_limits = [
        step
        for _, steps in plan_stages(valid_segments)
        for step in steps
        if step.startswith("WindowGroupLimit")
    ]
    assert not any("arrival_stop_id" in step for step in group_limits)
