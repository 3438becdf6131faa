"""Row numbers, running totals and pagination without moving all data to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.text import ColumnOrName
from milepost.operators.lineage import checkpoint
from milepost.operators.selection import nulls_last

# monotonically_increasing_id() stores the row index in its lower 33 bits and the partition id in the upper bits.
_ROW_BITS = 33
# Pages that end within this many rows use a top-k merge; later pages use a distributed sort.
TOP_K_ROWS = 100_000


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, after: int = 0
) -> DataFrame:
    """Prepend a ``bigint`` column of consecutive row numbers starting at ``after + 1``.

    ``order_by`` must be unique; column names sort with nulls first. After a distributed sort, each partition numbers
    its own rows and adds the sizes of the preceding partitions, so only one count per partition is collected. The
    sorted rows are checkpointed to keep the numbers stable across task retries.
    """
    indexed_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    n_partitions = indexed_df.rdd.getNumPartitions()
    sizes = (
        dict(indexed_df.groupBy(partition_id).count().collect())
        if n_partitions > 1
        else {}
    )
    starts = accumulate(
        (sizes.get(index, 0) for index in range(n_partitions - 1)), initial=after + 1
    )
    offsets_sql = ", ".join(
        f"{start - (index << _ROW_BITS)}L" for index, start in enumerate(starts)
    )
    row_number = F.col(output_col) + F.get(
        F.expr(f"array({offsets_sql})"), partition_id
    )
    return indexed_df.select(row_number.alias(output_col), *df.columns)


def with_row_number_by_range(
    df: DataFrame, range_col: str, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Like ``with_row_number``, for data already partitioned by ``range_col``, which must ascend with ``order_by``.

    The ranges depend only on the row values, so task retries produce the same numbers without a checkpoint.
    """
    sizes = df.groupBy(range_col).count()
    offsets = sizes.select(
        range_col,
        (F.sum("count").over(Window.orderBy(range_col)) - F.col("count")).alias(
            "_earlier"
        ),
    )
    numbered_df = df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(range_col).orderBy(*order_by)),
    )
    row_number = F.col(output_col) + F.col("_earlier")
    return numbered_df.join(F.broadcast(offsets), range_col).select(
        row_number.alias(output_col), *df.columns
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the inclusive running total of ``amount`` per group. ``order_by`` must be unique within each group.

    A plain window would move a whole group to one task. Instead, large groups are spread over range partitions,
    each of which computes a local running total and adds the group's subtotals from the preceding partitions.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumn("_group", F.struct(*keys))
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy("_range", "_group")
        .agg(F.sum(amount).alias("_subtotal"))
        .select(
            "_range",
            "_group",
            F.sum("_subtotal").over(preceding_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Only a partition's first group can continue from an earlier one, so at most one row per partition is broadcast.
    return (
        partitioned_df.join(F.broadcast(offsets), ["_range", "_group"], "left")
        .withColumn(
            output_col,
            F.sum(amount).over(running_window) + F.coalesce("_carried", F.lit(0)),
        )
        .select(*df.columns, output_col)
    )


def paginate(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int | None, offset: int = 0
) -> DataFrame:
    """Skip ``offset`` rows and return the next ``limit``, with their overall ``position`` as the first column.

    ``order_by`` must be unique; column names sort with nulls last. Without a limit, all remaining rows are returned.
    """
    if offset < 0 or (limit is not None and limit < 1):
        raise ValueError("a page needs a positive limit and an offset of at least 0")
    order_by = nulls_last(order_by)
    if limit is not None and offset + limit <= TOP_K_ROWS:
        position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        numbered_df = (
            df.orderBy(*order_by)
            .limit(offset + limit)
            .select(position.alias("position"), "*")
        )
    else:
        numbered_df = with_row_number(df, order_by, "position")
    numbered_df = numbered_df.filter(F.col("position") > offset)
    return (
        numbered_df
        if limit is None
        else numbered_df.filter(F.col("position") <= offset + limit)
    )


def restore_page_order(df: DataFrame, limit: int | None) -> DataFrame:
    """Re-sort the output of ``paginate`` after joins. Reapplying the limit lets Spark avoid a range shuffle."""
    sorted_df = df.orderBy("position")
    return (
        sorted_df.limit(limit)
        if limit is not None and limit <= TOP_K_ROWS
        else sorted_df
    )
