"""Shards documents into contiguous ranges of a Hilbert curve over their metadata. Uses built-in functions only.

Sorting by several columns clusters files by the first column only. Neighbours on a Hilbert curve are close in all
dimensions, so each file has narrow min/max statistics for every dimension, enabling data skipping on any of them.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm import corpus
from milepost.operators.joins import lookup_join
from milepost.operators.lineage import run_concurrently, scratch_table
from milepost.operators.numbering import with_running_total

BALANCE_STRATEGIES = ("bytes", "rows")


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert curve index of a point with ``bits`` bits per coordinate (Skilling, 2004)."""
    n_axes = len(coords)
    if bits < 1 or not 1 <= n_axes * bits <= 62:
        raise ValueError("the curve needs 1 to 62 bits in all")
    steps = F.sequence(F.lit(0), F.lit(n_axes * bits - 1))

    def get_axis_and_bit(step: Column) -> tuple[Column, Column]:
        """Return a step's axis and bit mask. Steps cycle through all axes, from the most significant bit down."""
        level = (bits - 1 - F.floor(step / n_axes)).cast("int")
        return step % n_axes, F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), level
        )

    def reorient(point: Column, step: Column) -> Column:
        """If the current bit is set, invert the first axis's lower bits; otherwise swap them with this axis's."""
        axis, bit = get_axis_and_bit(step)
        swap_mask = F.when(
            point[axis].bitwiseAND(bit) == 0,
            point[0].bitwiseXOR(point[axis]).bitwiseAND(bit - 1),
        )

        def update_coord(value: Column, index: Column) -> Column:
            xor_mask = F.when(index == 0, F.coalesce(swap_mask, bit - 1)).when(
                index == axis, swap_mask
            )
            return value.bitwiseXOR(F.coalesce(xor_mask, F.lit(0)))

        return F.transform(point, update_coord)

    def from_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            axis, bit = get_axis_and_bit(step)
            return (
                2 * index + (index + (point[axis].bitwiseAND(bit) > 0).cast("int")) % 2
            )

        return F.aggregate(steps, F.lit(0).cast("bigint"), append_bit)

    return F.aggregate(
        steps, F.array(*coords).cast("array<bigint>"), reorient, from_gray_code
    )


def _quantile_bucket(rows: DataFrame, value: Column, bits: int) -> Column:
    """Map values of any orderable type to buckets with roughly equal row counts. Nulls map to bucket 0."""
    counts = rows.groupBy(value.alias("value")).count().filter("value IS NOT NULL")
    cumulative = with_running_total(counts, [], ["value"], F.col("count"), "through")
    n_rows = cumulative.agg(F.max("through")).first()[0]
    if n_rows is None:
        return F.lit(0)
    midpoint_bucket = F.floor(
        (F.col("through") - F.col("count") / 2) * (1 << bits) / n_rows
    )
    buckets, lower_bounds = zip(
        *sorted(cumulative.groupBy(midpoint_bucket).agg(F.min("value")).collect())
    )
    bucket_index = F.size(
        F.filter(F.lit(list(lower_bounds)), lambda bound: bound <= value)
    )
    return F.lit([0, *buckets])[bucket_index]


def assign_shards(
    docs: DataFrame,
    dimensions: Mapping[str, Column],
    n_shards: int,
    balance_by: str = "bytes",
    bits: int = 8,
) -> DataFrame:
    """Sort documents along a Hilbert curve over ``dimensions`` (``bits`` bits each) and split it into shards.

    With ``balance_by="bytes"``, no shard deviates from the mean size by more than the largest document; a document's
    size is its UTF-8 byte length plus 1. With ``balance_by="rows"``, document counts differ by at most one.

    Returns one row per input row: ``doc_id``, ``size``, ``text_crc32``, ``text_hash``, the ``metadata`` struct,
    ``curve_index``, ``shard``, and ``slot``, a gapless index within the shard. Texts are read once and not shuffled.
    Ties on the curve are broken by id, then by text hash, so a shard boundary may split a dense cell. Null texts are
    treated as empty, null metadata and ids sort first, and each duplicate row gets its own slot.
    """
    if balance_by not in BALANCE_STRATEGIES or n_shards < 1 or bits > 12:
        raise ValueError(
            f"sharding needs a law of {' or '.join(BALANCE_STRATEGIES)}, at least one shard and at most 12 bits"
        )
    text = corpus.sanitized_text()
    doc_stats = docs.select(
        F.col("doc_id").cast("bigint"),
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        corpus.row_hash().alias("text_hash"),
        F.struct(*(value.alias(name) for name, value in dimensions.items())).alias(
            "metadata"
        ),
    )
    weight = F.col("size") if balance_by == "bytes" else F.lit(1)
    with corpus.in_steps(docs.sparkSession) as persist_result:
        doc_stats = scratch_table(doc_stats)
        quantisers = (
            partial(_quantile_bucket, doc_stats, F.col("metadata")[name], bits)
            for name in dimensions
        )
        total, *coords = run_concurrently(
            docs.sparkSession,
            lambda: doc_stats.agg(F.sum(weight)).first()[0],
            *quantisers,
        )
        indexed = scratch_table(
            doc_stats.withColumn("curve_index", hilbert_index(coords, bits))
        )
        cumulative = with_running_total(
            indexed, [], ["curve_index", "doc_id", "text_hash"], weight, "through"
        )
        # Assign each document to the shard that contains the midpoint of its cumulative weight range.
        doubled_midpoint = (2 * F.col("through") - weight).cast("decimal(20, 0)")
        shard = F.call_function(
            "div", doubled_midpoint * n_shards, F.lit(2 * (total or 1))
        ).cast("int")
        assignments = with_running_total(
            cumulative.withColumn("shard", shard),
            ["shard"],
            ["through"],
            F.lit(1),
            "slot",
        )
        return persist_result(
            assignments.withColumn("slot", F.col("slot") - 1).drop("through")
        )


def write_shards(
    docs: DataFrame,
    assignments: DataFrame,
    output_dir: str,
    rows_per_file: int = 100_000,
) -> None:
    """Write documents as Parquet under ``shard=<n>``, using the ``assignments`` from ``assign_shards``.

    Each file covers a contiguous range of the curve. Rows contain ``slot``, ``metadata`` for filtering, and all input
    columns in the ``document`` struct. A shard can be written by multiple tasks.
    """
    join_key = F.struct("doc_id", F.col("text_hash").alias("hash"))
    keyed_docs = docs.select(
        corpus.row_key().alias("row"), F.struct("*").alias("document")
    ).dropDuplicates(["row"])
    joined = lookup_join(
        assignments.select(join_key.alias("row"), "shard", "slot", "metadata"),
        keyed_docs,
        ["row"],
        "inner",
    ).drop("row")
    ordered = joined.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(output_dir)
