"""Join calls to their trips and stops while shuffling the calls only once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.partitioning import compute_key_ranges
from milepost.plans.calls import STOP_KEY, TRIP_KEY

TRIP_RANGE_COLUMN = "trip_range"


def range_partition_calls(
    calls: DataFrame,
    sampling_df: DataFrame,
    trips: DataFrame,
    find_stops: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Range-partition calls by trip id, adding stop columns (as an inner join) and trip columns (as a left join).

    ``TRIP_RANGE_COLUMN`` holds the range id; any grouping that includes it needs no further shuffle. Each partition
    receives its trips and one copy of every stop it references, so busy stops cause no skew. ``find_stops`` takes the
    distinct rows of ``feed_id``, ``stop_id`` and ``TRIP_RANGE_COLUMN``, drops unknown stops and adds the stop columns.
    ``trips`` has one row per trip. ``sampling_df`` is a cheap proxy for ``calls``, used to compute the range bounds.
    """
    trip_range, n_ranges = compute_key_ranges(sampling_df, "trip_id")
    calls = calls.withColumn(TRIP_RANGE_COLUMN, trip_range)
    trips = trips.withColumn(TRIP_RANGE_COLUMN, trip_range)
    stops = find_stops(calls.select(*STOP_KEY, TRIP_RANGE_COLUMN).distinct())

    # A join would reshuffle the calls by its join keys, so union in the lookup rows and forward-fill them instead.
    lookups = {"_stop": (stops, STOP_KEY), "_trip": (trips, TRIP_KEY)}
    combined_df = calls
    for struct_col, (lookup_df, keys) in lookups.items():
        packed_df = lookup_df.select(
            *keys,
            TRIP_RANGE_COLUMN,
            F.struct(*lookup_df.drop(*keys, TRIP_RANGE_COLUMN).columns).alias(
                struct_col
            )
        )
        combined_df = combined_df.unionByName(packed_df, allowMissingColumns=True)
    combined_df = combined_df.repartitionById(n_ranges, TRIP_RANGE_COLUMN)
    for struct_col, (_, keys) in lookups.items():
        fill_window = Window.partitionBy("_hash", TRIP_RANGE_COLUMN, *keys).orderBy(
            "_asks"
        )
        combined_df = (
            combined_df.withColumns(
                {"_hash": F.xxhash64(*keys), "_asks": F.isnull(struct_col)}
            )
            .withColumn(
                struct_col,
                F.first(struct_col).over(
                    fill_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .filter("_asks")
        )
    return combined_df.filter("_stop IS NOT NULL").select(
        *calls.columns, "_trip.*", "_stop.*"
    )
