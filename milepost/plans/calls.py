"""Transformations of ``stop_times``, by far the largest table. Each row is one call of a trip at a stop."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import clock_time, day_offset, service_seconds
from milepost.functions.text import blank_to_null, is_number, truncate_to_int
from milepost.operators.partitioning import partition_count
from milepost.operators.selection import nulls_last_struct

TRIP_KEY = ["feed_id", "trip_id"]
STOP_KEY = ["feed_id", "stop_id"]


def select_sequenced_calls(stop_times: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the calls that have a trip id and a parseable sequence number, with their stop id and ``extra_cols``."""
    calls = stop_times.filter(is_number("stop_sequence")).select(
        *TRIP_KEY,
        truncate_to_int("stop_sequence").alias("stop_sequence"),
        blank_to_null("stop_id").alias("stop_id"),
        *extra_cols,
    )
    return calls.filter("trip_id IS NOT NULL AND stop_sequence IS NOT NULL")


def _parse_time_columns(parse: Callable[[str], Column], suffix: str) -> list[Column]:
    return [
        parse(f"{event}_time").alias(f"{event}_{suffix}")
        for event in ("arrival", "departure")
    ]


def clean_stop_times(stop_times: DataFrame) -> DataFrame:
    """Return sequenced calls with times as clock strings and as seconds of the service day. Duplicates are kept."""
    return select_sequenced_calls(
        stop_times,
        *_parse_time_columns(clock_time, "time"),
        *_parse_time_columns(service_seconds, "seconds"),
    )


def _prune_intermediate_calls(calls: DataFrame, counted: bool) -> DataFrame:
    """Drop calls that cannot be endpoints because they lie between two calls of their trip in the same Arrow batch.

    If ``counted`` is set, prune within blocks of 64 sequence numbers, and add a bitmask column ``seen`` that
    records all the sequence numbers observed in each remaining call's block.
    """

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sequence = batch["stop_sequence"].to_numpy().astype(np.int64)
            trip_codes = [
                batch[name].dictionary_encode("encode").indices.to_numpy()
                for name in TRIP_KEY
            ]
            keys = np.array([sequence >> 6, *trip_codes] if counted else trip_codes)
            order = np.lexsort([sequence, *keys])
            is_group_start = np.append(True, np.diff(keys[:, order]).any(axis=0))
            sequence = sequence[order]
            starts = np.flatnonzero(is_group_start)
            group_ids = np.cumsum(is_group_start) - 1
            is_boundary = (sequence == sequence[starts][group_ids]) | (
                sequence == np.maximum.reduceat(sequence, starts)[group_ids]
            )
            pruned = batch.take(order[is_boundary])
            if counted:
                seen_masks = np.bitwise_or.reduceat(1 << (sequence & 63), starts)[
                    group_ids[is_boundary]
                ]
                pruned = pa.record_batch(
                    [*pruned.columns, seen_masks], names=[*pruned.column_names, "seen"]
                )
            yield pruned

    output_fields = [*calls.dtypes, ("seen", "bigint")] if counted else calls.dtypes
    return calls.mapInArrow(prune_batches, ", ".join(map(" ".join, output_fields)))


def _pack_endpoint_candidates(
    stop_times: DataFrame, with_times: bool, counted: bool = False
) -> DataFrame:
    """Return candidate trip endpoints, with stop and times packed into a ``call`` struct whose ordering breaks ties.

    Taking the minimum of a struct sorts each task's rows. They are repartitioned by trip first, because the size of
    a scan partition depends on the input files. Streaming input is repartitioned to match its state partitions.
    """
    raw_time_cols = (
        [F.col("arrival_time"), F.col("departure_time")] if with_times else []
    )
    partition_args = (
        []
        if stop_times.isStreaming
        else [partition_count(stop_times.sparkSession, stop_times.count())]
    )
    calls = _prune_intermediate_calls(
        select_sequenced_calls(stop_times, *raw_time_cols), counted
    ).repartition(*partition_args, *TRIP_KEY)
    top_level_cols = [
        *TRIP_KEY,
        F.col("stop_sequence").cast("bigint"),
        *(["seen"] if counted else []),
    ]
    time_cols = (
        [
            *_parse_time_columns(clock_time, "time"),
            *_parse_time_columns(day_offset, "day"),
        ]
        if with_times
        else []
    )
    calls = calls.select(*top_level_cols, "stop_id", *time_cols)
    return calls.select(
        *top_level_cols,
        nulls_last_struct(calls.columns[len(top_level_cols) :]).alias("call"),
    )


def _endpoint_aggregates() -> list[Column]:
    return [
        F.expr("min(struct(stop_sequence AS rank, call)) AS departure"),
        F.expr("min(struct(-stop_sequence AS rank, call)) AS arrival"),
    ]


def _endpoint_columns(endpoint: str) -> list[Column]:
    """Return an endpoint's stop, time and seconds columns, using its arrival time or else its departure time."""
    call = f"{endpoint}.call"
    time = F.coalesce(f"{call}.arrival_time", f"{call}.departure_time")
    days = F.expr(
        f"IF({call}.arrival_time IS NULL, {call}.departure_day, {call}.arrival_day)"
    )
    return [
        F.col(f"{call}.stop_id").alias(f"{endpoint}_stop_id"),
        time.alias(f"{endpoint}_time"),
        service_seconds(time, days).alias(f"{endpoint}_seconds"),
    ]


def end_stops(stop_times: DataFrame) -> DataFrame:
    """Return the first and last stop of each trip without reading the time columns."""
    endpoints = (
        _pack_endpoint_candidates(stop_times, with_times=False)
        .groupBy(*TRIP_KEY)
        .agg(*_endpoint_aggregates())
    )
    return endpoints.selectExpr(
        *TRIP_KEY,
        "departure.call.stop_id AS departure_stop_id",
        "arrival.call.stop_id AS arrival_stop_id",
    )


def trip_endpoints(stop_times: DataFrame) -> DataFrame:
    """Return the stop, time and sequence number of each trip's first and last call.

    One aggregation computes both. Row order and duplicates don't affect the result; ``stop_times`` may be a stream.
    """
    endpoints = (
        _pack_endpoint_candidates(stop_times, with_times=True)
        .groupBy(*TRIP_KEY)
        .agg(*_endpoint_aggregates())
    )
    return endpoints.select(
        *TRIP_KEY,
        *_endpoint_columns("departure"),
        *_endpoint_columns("arrival"),
        F.expr("int(departure.rank) AS first_sequence"),
        F.expr("int(-arrival.rank) AS last_sequence"),
    )


def counted_endpoints(stop_times: DataFrame) -> DataFrame:
    """Return each trip's endpoints, with its count of distinct sequence numbers as ``calls``.

    A plain distinct count would shuffle every call. Packing 64 sequence numbers into each bitmask means that a
    typical trip still shuffles only two rows.
    """
    blocks = (
        _pack_endpoint_candidates(stop_times, with_times=True, counted=True)
        .groupBy(*TRIP_KEY, F.shiftright("stop_sequence", 6))
        .agg(*_endpoint_aggregates(), F.bit_or("seen").alias("seen"))
    )
    endpoints = blocks.groupBy(*TRIP_KEY).agg(
        F.min("departure").alias("departure"),
        F.min("arrival").alias("arrival"),
        F.sum(F.bit_count("seen")).alias("calls"),
    )
    return endpoints.select(
        *TRIP_KEY,
        *_endpoint_columns("departure"),
        *_endpoint_columns("arrival"),
        "calls",
    )
