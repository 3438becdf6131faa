"""Deterministic, skew-safe row selection within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.text import ColumnOrName


def nulls_last(order_by: Sequence[ColumnOrName]) -> list[Column]:
    """Convert column names to ascending, nulls-last sort keys, leaving ``Column`` expressions unchanged."""
    return [F.asc_nulls_last(key) if isinstance(key, str) else key for key in order_by]


def top_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit before and after the shuffle, so each task sends at most ``limit`` rows per
    group and no single task receives all the rows of a hot key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*nulls_last(order_by))
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row of each group. Unlike ``dropDuplicates``, this is deterministic."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def nulls_last_struct(fields: Sequence[str]) -> Column:
    """Build a struct of ``fields`` that compares from left to right with nulls last, for use with ``min``."""
    return F.struct(
        *(
            part
            for name in fields
            for part in (F.isnull(name).alias(f"lacks_{name}"), name)
        )
    )
