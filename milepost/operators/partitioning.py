"""Partition sizing based on row counts.

Spark sizes partitions by compressed bytes, so one task can end up sorting millions of narrow, similar rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MOST_ROWS_PER_TASK = 400_000
_MIN_ROWS_PER_TASK = 10_000


def partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that lets tasks sort narrow rows in memory and, given enough rows, uses every core."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return max(-(-n_rows // _MOST_ROWS_PER_TASK), parallelism, 1)


def partition_count_for_table(df: DataFrame) -> int:
    """Return the ``partition_count`` for ``df``, at least 2. Triggers a count, so ``df`` should be materialized."""
    # Spark loses the partitioning keys of a single partition and would shuffle it again for a join.
    return max(partition_count(df.sparkSession, df.count()), 2)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, or by default let Spark choose the number by data size."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def with_join_hint(lookup_df: DataFrame, *sources: DataFrame) -> DataFrame:
    """Hint a sort-merge join if a lookup table may exceed the per-task row limit, or a broadcast if it must be small.

    Spark decides by file size, but a million ids that take a few megabytes on disk take hundreds as a hash table.
    ``sources`` are counted for an upper bound: materialized tables with at least as many total rows as ``lookup_df``.
    """
    n_rows = sum(source.count() for source in sources)
    if n_rows > _MOST_ROWS_PER_TASK:
        return lookup_df.hint("merge")
    return F.broadcast(lookup_df) if n_rows <= _MIN_ROWS_PER_TASK else lookup_df


def compute_key_ranges(
    df: DataFrame, key: str, samples_per_range: int = 100
) -> tuple[Column, int]:
    """Split ``key`` into partition-sized ranges and return a zero-based range id column and the number of ranges.

    Unlike with ``repartitionByRange``, the bounds are fixed, so several tables can be co-partitioned. The bounds
    come from a sample, which only affects how balanced the ranges are.
    """
    n_rows = df.count()
    n_ranges, bounds = partition_count(df.sparkSession, n_rows), []
    if n_ranges > 1:
        sample_df = (
            df.select(key)
            .dropna()
            .sample(min(samples_per_range * n_ranges / n_rows, 1.0), seed=0)
        )
        values = sorted(value for (value,) in sample_df.collect())
        bounds = sorted(
            {
                values[len(values) * index // n_ranges]
                for index in range(1, n_ranges)
                if values
            }
        )
    if not bounds:
        return F.lit(0), 1

    def binary_search_step(acc: Column, step: Column) -> Column:
        return F.when(
            F.col(key) >= F.get(F.lit(bounds), acc + step - 1), acc + step
        ).otherwise(acc)

    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]
    # A non-nullable range id stops joins from pushing down a null filter, which would prevent shuffle reuse.
    return (
        F.coalesce(F.aggregate(F.lit(steps), F.lit(0), binary_search_step), F.lit(0)),
        len(bounds) + 1,
    )
