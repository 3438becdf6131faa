"""The rail mart: a fact table of links with six dimensions, and the table of all calls."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import date_key, is_night_time, service_seconds
from milepost.functions.geo import is_strict_point
from milepost.operators.constraints import TableSpec, check_constraints, build_rules
from milepost.operators.joins import (
    ENDPOINTS,
    explode_endpoints,
    endpoint_columns,
    lookup_join,
    join_endpoints,
    maybe_matching,
)
from milepost.operators.lineage import run_concurrently, scratch_table, scratch_tables
from milepost.operators.numbering import with_row_number_by_range, with_row_number
from milepost.operators.selection import first_per_group
from milepost.plans.calendars import SERVICE_KEY, get_service_dates
from milepost.plans.call_ranges import TRIP_RANGE_COLUMN, range_partition_calls
from milepost.plans.calls import TRIP_KEY, clean_stop_times
from milepost.plans.countries import (
    COUNTRY_ATTRIBUTES,
    clean_countries,
    normalize_country_column,
)
from milepost.plans.feeds import filter_feeds_with_rows, deduplicate_by_id
from milepost.plans.stops import get_located_stops
from milepost.sources.gtfs import Timetable

DIM_COUNTRY = TableSpec(
    "dim_country",
    "country_key",
    unique=("country_code",),
    widths={"country_code": 4, "iso3_code": 4},
)
DIM_OPERATOR = TableSpec(
    "dim_operator",
    "operator_key",
    unique=("operator_id",),
    widths={"operator_id": 64, "operator_name": 256, "operator_country": 64},
)
DIM_ROUTE = TableSpec(
    "dim_route",
    "route_key",
    widths={"route_id": 128, "operator_id": 64, "country_code": 64},
)
DIM_STATION = TableSpec(
    "dim_station",
    "station_key",
    widths={"stop_id": 128, "station_name": 256, "country_code": 64},
)
DIM_TIME = TableSpec(
    "dim_time", "time_key", unique=("time_value",), times=("time_value",)
)
DIM_DATE = TableSpec("dim_date", "date_key", unique=("date_value",))
FACT = TableSpec(
    "fact_trip_segment",
    "fact_trip_key",
    dimensions={
        "country_key": DIM_COUNTRY,
        "operator_key": DIM_OPERATOR,
        "route_key": DIM_ROUTE,
        **dict.fromkeys(endpoint_columns("station_key"), DIM_STATION),
        **dict.fromkeys(endpoint_columns("time_key"), DIM_TIME),
        "date_key": DIM_DATE,
    },
    widths={"trip_business_id": 128},
)
TRIP_STOP = TableSpec(
    "trip_stop", "trip_stop_key", times=("arrival_time", "departure_time")
)

DIMENSIONS = (DIM_COUNTRY, DIM_OPERATOR, DIM_ROUTE, DIM_STATION, DIM_TIME, DIM_DATE)
TABLES = (*DIMENSIONS, FACT)

_ROUTE_KEY = ["route_id", "operator_id", "country_code"]
_STATION_KEY = ["stop_id", "country_code"]
_CALL_KEY = ["trip_id", "date_value", "stop_sequence"]
_CALL_TIEBREAKERS = ["feed_id", "stop_id", "arrival_time", "departure_time"]
CALL_DETAIL_COLUMNS = (
    "stop_sequence",
    "stop_id",
    "stop_name",
    "stop_lat",
    "stop_lon",
    "arrival_time",
    "departure_time",
    "date_value",
)


@dataclass(frozen=True)
class RailMart:
    """The mart's star schema: six dimensions and one fact table."""

    dim_country: DataFrame
    dim_operator: DataFrame
    dim_route: DataFrame
    dim_station: DataFrame
    dim_time: DataFrame
    dim_date: DataFrame
    fact_trip_segment: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables by name, dimensions first."""
        return {table.name: getattr(self, table.name) for table in TABLES}

    def stored(self) -> "RailMart":
        """Materialize the mart as scratch tables, so the planner has size statistics as it does for a published mart."""
        return RailMart(*scratch_tables(*self.tables().values()))

    @cached_property
    def owned_facts(self) -> DataFrame:
        """The facts with ``country``, ``operator`` and ``trip_id``, using the same column names as the links."""
        countries = self.dim_country.selectExpr(
            "country_key", "country_code AS country"
        )
        operators = self.dim_operator.selectExpr(
            "operator_key", "operator_id AS operator"
        )
        facts = lookup_join(
            lookup_join(self.fact_trip_segment, countries, ["country_key"]),
            operators,
            ["operator_key"],
        )
        return facts.withColumn("trip_id", F.col("trip_business_id"))

    @cached_property
    def timed_facts(self) -> DataFrame:
        """The facts with their ``departure_time``, ``arrival_time`` and ``date_value``."""
        return self._with_times(self.fact_trip_segment)

    @cached_property
    def detailed(self) -> DataFrame:
        """The facts denormalized with attributes from all dimensions."""
        stations = self.dim_station.selectExpr(
            "station_key",
            "station_name AS station",
            "station_lat AS lat",
            "station_lon AS lon",
        )
        with_routes = lookup_join(
            self.owned_facts,
            self.dim_route.select("route_key", "route_id"),
            ["route_key"],
        )
        return self._with_times(join_endpoints(with_routes, stations, ["station_key"]))

    def _with_times(self, facts: DataFrame) -> DataFrame:
        # Safe to broadcast: there are at most 86,400 times, and eight-digit keys allow fewer than four million dates.
        times = F.broadcast(self.dim_time.selectExpr("time_key", "time_value AS time"))
        joined = lookup_join(
            join_endpoints(facts, times, ["time_key"]),
            F.broadcast(self.dim_date),
            ["date_key"],
        )
        return joined.select(*facts.columns, *endpoint_columns("time"), "date_value")

    def violations(self) -> DataFrame:
        """Count violations of each unique key, foreign key and length constraint, and facts with no dimension match."""
        return check_constraints(
            self.tables(), build_rules(TABLES, key_rule="unique", unmatched=True)
        )


def _rename_to_mart_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"country": "country_code", "operator": "operator_id"})


def dim_country(country_list: DataFrame) -> DataFrame:
    """Build the country dimension from the country list, assigning surrogate keys in country code order."""
    return with_row_number(
        clean_countries(country_list), ["country_code"], DIM_COUNTRY.key
    )


def dim_country_from_links(links: DataFrame) -> DataFrame:
    """Build a fallback country dimension from the links' codes, with empty names, for runs without a country list."""
    name_columns = COUNTRY_ATTRIBUTES[:3]
    membership_columns = COUNTRY_ATTRIBUTES[3:]
    codes = (
        links.filter("country IS NOT NULL")
        .selectExpr("country AS country_code")
        .distinct()
    )
    return with_row_number(codes, ["country_code"], DIM_COUNTRY.key).withColumns(
        dict.fromkeys(name_columns, F.lit(""))
        | dict.fromkeys(membership_columns, F.lit(None).cast("string"))
    )


def dim_operator(
    links: DataFrame, night_operators: DataFrame, countries: DataFrame
) -> DataFrame:
    """Build the operator dimension from the links and night-train lists. Timetable values take precedence."""
    from_links = links.selectExpr(
        "operator AS operator_id", "operator AS link_name", "country AS link_country"
    )
    from_lists = normalize_country_column(
        night_operators.filter("operator_id IS NOT NULL"), "operator_country", countries
    )
    operators = (
        from_links.unionByName(from_lists, allowMissingColumns=True)
        .groupBy("operator_id")
        .agg(
            F.coalesce(F.min("link_name"), F.min("operator_name")).alias(
                "operator_name"
            ),
            F.coalesce(F.min("link_country"), F.min("operator_country")).alias(
                "operator_country"
            ),
            (F.count("is_night") > 0).alias("is_night_operator"),
        )
    )
    return with_row_number(operators, ["operator_id"], DIM_OPERATOR.key)


def dim_route(links: DataFrame) -> DataFrame:
    """Build the route dimension, with one row per route id, operator and country."""
    routes = (
        _rename_to_mart_columns(links)
        .filter("route_id IS NOT NULL")
        .groupBy(*_ROUTE_KEY)
        .agg(F.min("route_type").alias("route_type"))
    )
    return with_row_number(routes, _ROUTE_KEY, DIM_ROUTE.key)


def dim_station(links: DataFrame) -> DataFrame:
    """Build one station row per endpoint stop id and country, dropping invalid coordinates left by canonicalization."""
    endpoints = explode_endpoints(
        links, ["stop_id", "station", "lat", "lon"], keep=["country"]
    ).selectExpr(
        "stop_id",
        "station AS station_name",
        "lat AS station_lat",
        "lon AS station_lon",
        "country AS country_code",
    )
    stations = first_per_group(
        endpoints, _STATION_KEY, ["station_name", "station_lat", "station_lon"]
    )
    return with_row_number(
        stations.filter(is_strict_point("station_lat", "station_lon")),
        _STATION_KEY,
        DIM_STATION.key,
    )


def dim_time(links: DataFrame) -> DataFrame:
    """Build the time dimension from the links' departure and arrival times, keyed by seconds since midnight."""
    times = (
        explode_endpoints(links, ["time"]).selectExpr("time AS time_value").distinct()
    )
    return (
        times.select(service_seconds("time_value").alias("time_key"), "time_value")
        .filter("time_key IS NOT NULL")
        .selectExpr(
            "*",
            "int(time_key DIV 3600) AS hour",
            "int(time_key DIV 60 % 60) AS minute",
            "time_key % 60 AS second",
        )
        .withColumn("is_night", is_night_time("time_value"))
    )


def dim_date(links: DataFrame) -> DataFrame:
    """Build the date dimension from the links' service dates, keyed by ``yyyyMMdd``."""
    dates = (
        links.filter("service_date IS NOT NULL")
        .selectExpr("service_date AS date_value")
        .distinct()
    )
    date_parts = (
        F.expr(f"{part}(date_value)").alias(part) for part in ("year", "month", "day")
    )
    return dates.select(
        date_key("date_value").alias("date_key"), "date_value", *date_parts
    )


def _build_facts(
    keyed_links: DataFrame,
    countries: DataFrame,
    operators: DataFrame,
    routes: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    """Replace each link's natural keys with surrogate keys. Time and date keys are derived without a join."""
    facts = _rename_to_mart_columns(keyed_links)
    facts = lookup_join(
        facts, countries.select("country_code", DIM_COUNTRY.key), ["country_code"]
    )
    facts = lookup_join(
        facts, operators.select("operator_id", DIM_OPERATOR.key), ["operator_id"]
    )
    facts = lookup_join(facts, routes.select(*_ROUTE_KEY, DIM_ROUTE.key), _ROUTE_KEY)
    facts = join_endpoints(
        facts,
        stations.select(*_STATION_KEY, DIM_STATION.key),
        ["stop_id"],
        ["country_code"],
    )
    facts = facts.withColumns(
        {
            **{
                f"{endpoint}_time_key": service_seconds(f"{endpoint}_time")
                for endpoint in ENDPOINTS
            },
            "date_key": date_key("service_date"),
        }
    )
    return facts.selectExpr(
        FACT.key,
        *FACT.dimensions,
        "trip_id AS trip_business_id",
        "is_night",
        "is_cross_border",
        "distance_km",
    )


def build_mart(
    links: DataFrame, country_list: DataFrame, night_operators: DataFrame
) -> RailMart:
    """Build the mart with one fact per link. Values with no matching dimension row get a null foreign key."""
    links = with_row_number(links, TRIP_KEY, FACT.key)
    countries, operators, routes, stations = run_concurrently(
        links.sparkSession,
        # Materialize so the planner knows this dimension is small and avoids shuffling the facts by country.
        lambda: scratch_table(
            dim_country_from_links(links)
            if country_list.isEmpty()
            else dim_country(country_list)
        ),
        partial(dim_operator, links, night_operators, clean_countries(country_list)),
        partial(dim_route, links),
        partial(dim_station, links),
    )
    facts = _build_facts(links, countries, operators, routes, stations)
    return RailMart(
        countries, operators, routes, stations, dim_time(links), dim_date(links), facts
    )


def _get_located_calls(
    timetable: Timetable, trip_ids: DataFrame | None = None
) -> DataFrame:
    """Return range-partitioned calls at stops with coordinates, deduplicated by trip id, date and stop sequence."""
    stop_times, trips = timetable.stop_times, timetable.trips
    feeds = scratch_table(
        filter_feeds_with_rows(timetable.feeds, trips).select("feed_id")
    )
    if trip_ids is not None:
        stop_times, trips = (
            maybe_matching(df, trip_ids.toDF("trip_id"), ["trip_id"])
            for df in (stop_times, trips)
        )
    trips = deduplicate_by_id(trips, "trip_id", through="service_id")
    dates = lookup_join(
        trips,
        get_service_dates(timetable.calendar, timetable.calendar_dates),
        SERVICE_KEY,
        "inner",
    )

    def lookup_stops(stop_keys: DataFrame) -> DataFrame:
        stops = get_located_stops(
            timetable.stops, lookup_join(stop_keys, feeds, ["feed_id"], "left_semi")
        )
        return stops.selectExpr(
            *stop_keys.columns, "stop_name", "lat AS stop_lat", "lon AS stop_lon"
        )

    calls = clean_stop_times(stop_times).drop(*endpoint_columns("seconds"))
    calls = range_partition_calls(
        calls,
        stop_times,
        dates.selectExpr(*TRIP_KEY, "service_date AS date_value"),
        lookup_stops,
    )
    return first_per_group(calls, [TRIP_RANGE_COLUMN, *_CALL_KEY], _CALL_TIEBREAKERS)


def _with_country_and_operator(
    calls: DataFrame, feeds: DataFrame, countries: DataFrame, *leading_columns: str
) -> DataFrame:
    feed_lookup = scratch_table(
        normalize_country_column(
            feeds.select("feed_id", "country", "operator"), "country", countries
        )
    )
    enriched = lookup_join(
        calls, _rename_to_mart_columns(feed_lookup), ["feed_id"], "inner"
    )
    return enriched.select(
        *leading_columns, "country_code", "operator_id", "trip_id", *CALL_DETAIL_COLUMNS
    )


def build_trip_calls(
    timetable: Timetable, countries: DataFrame, trip_ids: DataFrame | None = None
) -> DataFrame:
    """Return all calls at stops with coordinates, deduplicated across feeds by trip id, date and stop sequence.

    A materialized ``trip_ids`` table prefilters the scan. The filter is approximate, so a few other trips may remain.
    """
    return _with_country_and_operator(
        _get_located_calls(timetable, trip_ids), timetable.feeds, countries
    )


def trip_stops(timetable: Timetable, countries: DataFrame) -> DataFrame:
    """Build the ``trip_stop`` table: all rows of ``build_trip_calls``, numbered by trip id, date and stop sequence.

    The stop and date joins, deduplication and row numbering share a single shuffle of the calls.
    """
    keyed_calls = with_row_number_by_range(
        _get_located_calls(timetable), TRIP_RANGE_COLUMN, _CALL_KEY, TRIP_STOP.key
    )
    return _with_country_and_operator(
        keyed_calls, timetable.feeds, countries, TRIP_STOP.key
    )
