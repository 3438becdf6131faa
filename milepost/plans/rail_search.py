"""Search queries and statistics on the rail mart.

All filters are optional, text filters are case-insensitive, and nulls never match. Searches return one page, with
each row's ``position`` in the full result; ``limit=None`` returns all matches. Dimensions are filtered before
they are joined to the facts, and their attributes are looked up only for the requested page.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import ENDPOINTS, endpoint_columns, lookup_join
from milepost.operators.numbering import (
    restore_page_order,
    paginate,
    with_running_total,
)
from milepost.plans.filters import (
    equals_filter,
    country_filter,
    apply_filters,
    contains_filter,
    filter_by_dimension,
    coverage_aggregates,
)
from milepost.plans.rail_mart import CALL_DETAIL_COLUMNS, RailMart

_OPERATOR_TRIP_KEY = ["trip_id", "operator_id", "country_code"]
_COUNTRY_NAME_EXPRS = ("country_name_fr AS name_fr", "country_name_en AS name_en")


def search_trips(
    mart: RailMart,
    *,
    is_night: bool | None = None,
    country: str | None = None,
    operator: str | None = None,
    departure_station: str | None = None,
    arrival_station: str | None = None,
    limit: int | None = 100,
    offset: int = 0,
) -> DataFrame:
    """Return a page of matching facts with attributes from all dimensions."""
    matches = apply_filters(mart.fact_trip_segment, equals_filter("is_night", is_night))
    # Country codes are unique, so at most one row is broadcast.
    matches = filter_by_dimension(
        matches,
        "country_key",
        F.broadcast(mart.dim_country),
        country_filter(country, "country_code"),
    )
    matches = filter_by_dimension(
        matches,
        "operator_key",
        mart.dim_operator,
        equals_filter("operator_id", operator),
    )
    for endpoint, name in zip(ENDPOINTS, (departure_station, arrival_station)):
        matches = filter_by_dimension(
            matches,
            f"{endpoint}_station_key",
            mart.dim_station,
            contains_filter("station_name", name),
        )
    paginated_mart = replace(
        mart, fact_trip_segment=paginate(matches, ["fact_trip_key"], limit, offset)
    )
    return restore_page_order(paginated_mart.detailed, limit).select(
        "position",
        "fact_trip_key",
        "country",
        "operator",
        "trip_id",
        "route_id",
        *endpoint_columns("station", "lat", "lon", "time"),
        F.col("date_value").alias("departure_date"),
        "is_night",
        "is_cross_border",
    )


def itineraries(
    mart: RailMart,
    trip_stop: DataFrame,
    *,
    trip_id: str | None = None,
    operator: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Return each fact's calls with their ``position`` in stop order. Includes all facts if no filter is given."""
    filters = (
        equals_filter("trip_id", trip_id),
        equals_filter("operator_id", operator),
        country_filter(country, "country_code"),
    )
    facts = mart.owned_facts.selectExpr(
        "fact_trip_key", "trip_id", "operator AS operator_id", "country AS country_code"
    )
    calls = lookup_join(
        apply_filters(trip_stop, *filters),
        apply_filters(facts, *filters),
        _OPERATOR_TRIP_KEY,
        "inner",
    )
    calls = calls.select("fact_trip_key", *CALL_DETAIL_COLUMNS)
    numbered_calls = with_running_total(
        calls, ["fact_trip_key"], ["stop_sequence", "date_value"], F.lit(1), "position"
    )
    return numbered_calls.selectExpr(
        "fact_trip_key", "int(position) AS position", *CALL_DETAIL_COLUMNS
    )


def search_stations(
    dim_station: DataFrame,
    *,
    country: str | None = None,
    name: str | None = None,
    limit: int | None = 5000,
    offset: int = 0,
) -> DataFrame:
    """Return a page of matching stations, sorted by name."""
    matches = apply_filters(
        dim_station,
        country_filter(country, "country_code"),
        contains_filter("station_name", name),
    )
    return paginate(matches, ["station_name", "station_key"], limit, offset)


def list_operators(
    dim_operator: DataFrame, *, limit: int | None = None, offset: int = 0
) -> DataFrame:
    """List operators, sorted by name."""
    return paginate(
        dim_operator.drop("operator_key"),
        ["operator_name", "operator_id"],
        limit,
        offset,
    )


def _count_trips_by_country(facts: DataFrame) -> DataFrame:
    return facts.groupBy(F.col("country").alias("country_code")).agg(
        F.count("*").alias("trips")
    )


def list_countries(dim_country: DataFrame, facts: DataFrame) -> DataFrame:
    """List countries with at least one trip. ``facts`` can be links or a mart's ``owned_facts``."""
    return dim_country.join(
        _count_trips_by_country(facts), "country_code", "left_semi"
    ).selectExpr("country_code", *_COUNTRY_NAME_EXPRS)


def coverage(dim_country: DataFrame, facts: DataFrame) -> DataFrame:
    """Count trips by feed country for every EU, EFTA and candidate country, including those with no trips."""
    return (
        dim_country.filter("'T' IN (eu_member, efta_member, candidate_member)")
        .join(_count_trips_by_country(facts), "country_code", "left")
        .selectExpr(
            "country_code",
            "iso3_code",
            *_COUNTRY_NAME_EXPRS,
            "coalesce(trips, 0) AS trips",
        )
    )


def coverage_stats(facts: DataFrame) -> DataFrame:
    """Return one row with the shares of night and cross-border trips, or all zeros if there are no facts."""
    return facts.agg(*coverage_aggregates(F.lit(True)))
