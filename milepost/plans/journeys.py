"""Direct train connections and earliest-arrival routing across all operators."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import great_circle_km, is_strict_point
from milepost.operators.joins import lookup_join, maybe_matching, bloom_lookup_join
from milepost.operators.lineage import run_concurrently, scratch_scope, scratch_table
from milepost.operators.selection import first_per_group
from milepost.plans.calendars import SERVICE_KEY, build_service_day_masks
from milepost.plans.call_ranges import TRIP_RANGE_COLUMN, range_partition_calls
from milepost.plans.calls import STOP_KEY, TRIP_KEY, clean_stop_times
from milepost.plans.feeds import get_latest_downloads
from milepost.plans.stations import cluster_stops_by_proximity
from milepost.plans.transport_trips import classify_trips, is_train
from milepost.settings import JourneyRules, TransportSettings
from milepost.sources.gtfs import Timetable

_STATION_KEY = ["lat", "lon"]
_TRIP_RANGE_KEY = ["trip_id", "feed_id", TRIP_RANGE_COLUMN]


def _get_latest_train_trips(
    timetable: Timetable, settings: TransportSettings
) -> DataFrame:
    return classify_trips(
        timetable.with_feeds(get_latest_downloads(timetable.feeds)), settings
    ).filter(is_train())


def _build_station_calls(timetable: Timetable, trains: DataFrame) -> DataFrame:
    """Return one call per train and stop sequence, with its physical station and arrival and departure seconds."""

    def build_station_lookup() -> DataFrame:
        clustered = cluster_stops_by_proximity(
            timetable.stops, wanted=is_strict_point("lat", "lon")
        )
        return clustered.selectExpr(
            *STOP_KEY, "cluster_lat AS lat", "cluster_lon AS lon"
        )

    train_trips, stops = run_concurrently(
        trains.sparkSession,
        lambda: scratch_table(trains.select(*TRIP_KEY, "is_night")),
        build_station_lookup,
    )
    stop_times = maybe_matching(timetable.stop_times, train_trips, TRIP_KEY)
    calls = clean_stop_times(stop_times).drop("arrival_time", "departure_time")
    flagged_trips = train_trips.withColumn("is_listed", F.lit(True))
    calls = range_partition_calls(
        calls, stop_times, flagged_trips, lambda df: df.join(stops, STOP_KEY)
    ).filter("is_listed")
    tie_breakers = ["stop_id", "arrival_seconds", "departure_seconds"]
    return first_per_group(
        calls, [*_TRIP_RANGE_KEY, "stop_sequence"], tie_breakers
    ).selectExpr(
        *_TRIP_RANGE_KEY,
        "is_night",
        "stop_sequence",
        *_STATION_KEY,
        "coalesce(arrival_seconds, departure_seconds) AS arrival",
        "coalesce(departure_seconds, arrival_seconds) AS departure",
    )


def find_direct_connections(
    timetable: Timetable, settings: TransportSettings = TransportSettings()
) -> DataFrame:
    """Return train counts and the fastest travel time for each directly connected origin-destination pair.

    Uses the latest download of each URL, ignores service calendars and excludes pairs below the minimum distance.
    Trains with the same stations and running times are grouped into one pattern before their calls are paired.
    """
    call = F.struct(
        "stop_sequence",
        F.struct(*_STATION_KEY).alias("station"),
        "arrival",
        "departure",
    )
    trains = (
        _build_station_calls(timetable, _get_latest_train_trips(timetable, settings))
        .groupBy(*_TRIP_RANGE_KEY, "is_night")
        .agg(
            F.sort_array(F.collect_list(call)).alias("calls"),
            F.min("arrival").alias("origin"),
        )
    )
    patterns = trains.groupBy(
        F.col("calls.station").alias("stations"),
        F.expr("transform(calls, call -> call.arrival - origin) AS arrivals"),
        F.expr("transform(calls, call -> call.departure - origin) AS departures"),
    ).agg(F.count("*").alias("trains"), F.count_if("is_night").alias("night_trains"))

    direct_km = great_circle_km("start.lat", "start.lon", "finish.lat", "finish.lon")
    rides = (
        patterns.selectExpr("*", "posexplode(stations) AS (boarded, start)")
        .selectExpr(
            "*",
            "posexplode(slice(stations, boarded + 2, size(stations))) AS (passed, finish)",
        )
        .withColumn("km", direct_km * settings.detour_factor)
        .filter((F.col("km") > 0) & (F.col("km") >= settings.min_distance_km))
    )
    # A train that revisits a station has several rides per pair. Count only the outermost to avoid double counting.
    is_outermost_ride = F.expr(
        "array_position(stations, start) = boarded + 1"
        " AND NOT array_contains(slice(stations, boarded + passed + 3, size(stations)), finish)"
    )
    travel_seconds = F.expr("arrivals[boarded + passed + 1] - departures[boarded]")
    pair_exprs = (
        "start.lat AS from_lat",
        "start.lon AS from_lon",
        "finish.lat AS to_lat",
        "finish.lon AS to_lon",
    )
    return rides.groupBy(*map(F.expr, pair_exprs)).agg(
        F.max("km").alias("distance_km"),
        *(
            F.sum(F.when(is_outermost_ride, F.col(name))).alias(name)
            for name in ("trains", "night_trains")
        ),
        F.min(F.when(travel_seconds > 0, travel_seconds)).alias("fastest_seconds"),
    )


def _expand_by_one_ride(calls: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the earliest ``arrival`` at each station reachable in one ride from ``frontier``.

    A train can be boarded if it departs at or after the frontier station's ``ready`` time.
    """
    boardings = scratch_table(
        bloom_lookup_join(calls, frontier, _STATION_KEY, "inner")
        .filter("departure >= ready")
        .selectExpr(*TRIP_KEY, "stop_sequence AS boarded", "departure AS left_at")
    )
    rides = bloom_lookup_join(calls, boardings, TRIP_KEY, "inner").filter(
        "stop_sequence > boarded AND arrival >= left_at"
    )
    return rides.groupBy(*_STATION_KEY).agg(F.min("arrival").alias("arrival"))


def compute_earliest_arrivals(
    timetable: Timetable,
    day: date,
    journey_settings: JourneyRules = JourneyRules(),
    settings: TransportSettings = TransportSettings(),
) -> DataFrame:
    """Compute the earliest arrival at each station from the service day's busiest one, breaking ties by fewest rides.

    As in RAPTOR (Delling, Pajor and Werneck, 2012), round k finds the stations reached earlier with k rides than
    with fewer. Each round shuffles only the calls of trains leaving stations improved in the previous round.
    """
    services = build_service_day_masks(
        timetable.calendar, timetable.calendar_dates, day, day
    )
    with scratch_scope() as keep_result:
        active_trains = lookup_join(
            _get_latest_train_trips(timetable, settings),
            services,
            SERVICE_KEY,
            "left_semi",
        )
        calls = scratch_table(_build_station_calls(timetable, active_trains))
        hub = scratch_table(
            calls.groupBy(*_STATION_KEY)
            .count()
            .orderBy(F.desc("count"), *_STATION_KEY)
            .limit(1)
        )
        # Seed the hub arrival one transfer time before the start, so the first ride needs no special case.
        initial_arrival = F.lit(
            journey_settings.start_seconds - journey_settings.change_seconds
        )
        rounds = [
            hub.select(
                *_STATION_KEY, initial_arrival.alias("arrival"), F.lit(0).alias("rides")
            )
        ]

        def select_earliest(arrival_dfs: list[DataFrame]) -> DataFrame:
            earliest = F.min(F.struct("arrival", "rides")).alias("best")
            return (
                reduce(DataFrame.union, arrival_dfs)
                .groupBy(*_STATION_KEY)
                .agg(earliest)
                .select(*_STATION_KEY, "best.*")
            )

        while not rounds[-1].isEmpty():
            frontier = rounds[-1].select(
                *_STATION_KEY,
                (F.col("arrival") + journey_settings.change_seconds).alias("ready"),
            )
            candidates = _expand_by_one_ride(calls, frontier).withColumn(
                "rides", F.lit(len(rounds))
            )
            rounds.append(
                scratch_table(
                    select_earliest([*rounds, candidates]).filter(
                        F.col("rides") == len(rounds)
                    )
                )
            )

        hub_row = hub.first()
        hub_columns = (
            F.lit(hub_row and hub_row[axis]).cast("double").alias(f"hub_{axis}")
            for axis in _STATION_KEY
        )
        arrivals = select_earliest(rounds).filter("rides > 0")
        return keep_result(
            arrivals.select(
                *_STATION_KEY,
                *hub_columns,
                F.col("arrival").alias("arrival_seconds"),
                "rides",
            )
        )
