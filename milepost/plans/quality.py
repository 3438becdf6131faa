"""Data quality reports on feed contents, extracted trip counts and drop reasons."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.countries import country_code
from milepost.functions.geo import is_valid_point
from milepost.functions.services import in_ranges
from milepost.functions.text import integer, number, null_to_empty
from milepost.operators.joins import endpoint_columns
from milepost.plans.calls import counted_endpoints
from milepost.plans.rail_segments import (
    deduplicate_segments,
    has_required_fields,
    has_endpoint_coordinates,
    track_km,
)
from milepost.plans.transport_trips import FLIGHTS_SOURCE
from milepost.settings import RAIL_MART_ROUTE_TYPES, RailSettings
from milepost.sources.gtfs import Timetable

DROP_OUTCOMES = (
    "missing_critical",
    "invalid_coords",
    "distance_invalid",
    "distance_lt_min",
    "passed",
)


def build_feed_sources(feeds: DataFrame) -> DataFrame:
    """Return one trip ``source`` row per feed, with its ``url`` and ``country``."""
    return feeds.select(
        F.col("feed_id").cast("string").alias("source"),
        "url",
        country_code("country").alias("country"),
    )


def build_flight_source(spark: SparkSession) -> DataFrame:
    """Return the trip ``source`` row for the flight table, with a null URL and country."""
    return spark.sql(
        f"VALUES ('{FLIGHTS_SOURCE}', string(NULL), string(NULL)) AS flights (source, url, country)"
    )


def build_trip_sources(feeds: DataFrame) -> DataFrame:
    """Return the union of the feed sources and the flight source."""
    return build_feed_sources(feeds).union(build_flight_source(feeds.sparkSession))


def count_trips_by_source(
    sources: DataFrame, extracted: DataFrame, filtered: DataFrame
) -> DataFrame:
    """Add each source's trip counts before (``extracted``) and after (``after_filter``) filtering."""
    counts = (
        extracted.selectExpr("source", "false AS kept")
        .union(filtered.selectExpr("source", "true AS kept"))
        .groupBy("source")
        .agg(
            F.count_if(~F.col("kept")).alias("extracted"),
            F.count_if("kept").alias("after_filter"),
        )
    )
    return sources.join(counts, "source", "left").fillna(
        0, ["extracted", "after_filter"]
    )


def find_incomplete_feeds(
    feeds: DataFrame, required_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find feeds with no rows in at least one of ``required_tables``, and list those tables in ``missing``."""
    feed_tables = reduce(
        DataFrame.union,
        (
            df.select("feed_id", F.lit(name).alias("name"))
            for name, df in required_tables.items()
        ),
    )
    tables_by_feed = (
        feed_tables.distinct()
        .groupBy("feed_id")
        .agg(F.collect_set("name").alias("found"))
    )
    missing = F.array_except(
        F.lit(list(required_tables)), F.coalesce("found", F.array())
    )
    report = feeds.join(tables_by_feed, "feed_id", "left").select(
        "feed_id", "url", F.array_join(missing, ",").alias("missing")
    )
    return report.filter("missing != ''")


def count_drop_reasons(
    segments: DataFrame,
    settings: RailSettings = RailSettings(),
    tasks: int | None = None,
) -> DataFrame:
    """Count segments by the first validation check they fail, per country and operator.

    Missing and disallowed route types are counted separately, regardless of the segment's outcome.
    """
    km = track_km(settings)
    checks = (
        ~has_required_fields(settings),
        ~has_endpoint_coordinates(),
        km == 0,
        km < settings.min_distance_km,
        F.lit(True),
    )
    outcome = F.coalesce(
        *(F.when(condition, name) for condition, name in zip(checks, DROP_OUTCOMES))
    )
    is_disallowed = ~in_ranges(
        "route_type", settings.route_types.strip() or RAIL_MART_ROUTE_TYPES
    )
    return (
        deduplicate_segments(segments, tasks)
        .withColumn("outcome", outcome)
        .groupBy(null_to_empty("country").alias("country"), "operator")
        .agg(
            F.count("*").alias("total"),
            F.count_if(F.isnull("route_type")).alias("route_type_missing"),
            F.count_if(is_disallowed).alias("route_type_disallowed"),
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in DROP_OUTCOMES
            ),
        )
    )


def check_feed_integrity(timetable: Timetable) -> DataFrame:
    """Count the rows, duplicate ids, orphaned references and invalid values in each feed's four main files.

    Primary and foreign keys are counted in one aggregation, which avoids a skewed join on hub stops.
    """

    def build_key_struct(
        kind: str, column: str, is_primary_key: bool, is_invalid: Column | None = None
    ) -> Column:
        invalid_flag = F.lit(False) if is_invalid is None else is_invalid
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(column).alias("id"),
            F.lit(is_primary_key).alias("defines"),
            invalid_flag.alias("bad"),
        )

    invalid_point = ~is_valid_point(number("stop_lat"), number("stop_lon"))
    invalid_sequence = integer("stop_sequence").isNull()
    table_keys = (
        (timetable.routes, [build_key_struct("routes", "route_id", True)]),
        (
            timetable.trips,
            [
                build_key_struct("trips", "trip_id", True),
                build_key_struct("routes", "route_id", False),
            ],
        ),
        (timetable.stops, [build_key_struct("stops", "stop_id", True, invalid_point)]),
        (
            timetable.stop_times,
            [
                build_key_struct("trips", "trip_id", False, invalid_sequence),
                build_key_struct("stops", "stop_id", False),
            ],
        ),
    )
    id_counts = (
        reduce(
            DataFrame.union,
            (df.select("feed_id", F.inline(F.array(*keys))) for df, keys in table_keys),
        )
        .groupBy("feed_id", "kind", "id")
        .agg(
            F.count_if("defines").alias("defined"),
            F.count_if(~F.col("defines")).alias("used"),
            F.count_if("bad").alias("bad"),
        )
    )
    kinds = ("routes", "trips", "stops")
    size_metrics = {
        "routes": ("routes", "defined"),
        "trips": ("trips", "defined"),
        "stop_times": ("trips", "used"),
        "stops": ("stops", "defined"),
    }
    violation_metrics = {
        **{
            f"repeated_{kind}": (kind, "IF(id IS NULL, 0, greatest(defined - 1, 0))")
            for kind in kinds
        },
        **{
            f"unknown_{kind}": (kind, "IF(id IS NULL OR defined = 0, used, 0)")
            for kind in kinds
        },
        "bad_sequences": ("trips", "bad"),
        "bad_points": ("stops", "bad"),
    }
    feed_counts = id_counts.groupBy("feed_id").agg(
        *(
            F.expr(f"sum({count_expr}) FILTER (WHERE kind = '{kind}')").alias(name)
            for name, (kind, count_expr) in (size_metrics | violation_metrics).items()
        )
    )
    report = (
        timetable.feeds.select("feed_id").join(feed_counts, "feed_id", "left").fillna(0)
    )
    return report.select(
        "feed_id",
        *size_metrics,
        (F.least(*size_metrics) > 0).alias("is_complete"),
        *violation_metrics,
    )


def diff_feed_versions(feeds: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return the trips that were ``added``, ``removed`` or ``changed`` between successive downloads of a URL."""
    previous_feed_id = F.lag("feed_id").over(
        Window.partitionBy("url").orderBy("fetched_at", "feed_id")
    )
    version_pairs = (
        feeds.select(
            F.col("feed_id").alias("later"), previous_feed_id.alias("earlier"), "url"
        )
        .filter("earlier IS NOT NULL")
        .withColumn("feed_id", F.explode(F.array("earlier", "later")))
    )
    matched_stop_times = stop_times.join(version_pairs, "feed_id", "left_semi")
    summary = F.struct(*endpoint_columns("stop_id", "time"), "calls")
    before, after = (
        F.max(F.when(F.col("feed_id") == F.col(version), summary))
        for version in ("earlier", "later")
    )
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before != after, "changed")
    )
    return (
        counted_endpoints(matched_stop_times)
        .join(version_pairs, "feed_id")
        .groupBy("later", "trip_id", "earlier", "url")
        .agg(change_type.alias("change"))
        .filter("change IS NOT NULL")
        .toDF("feed_id", "trip_id", "previous_feed_id", "url", "change")
    )
