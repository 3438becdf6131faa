"""Search and statistics queries on the transport mart.

All filters are optional, text filters are case-insensitive, and nulls never match. Results are paginated and include
each row's ``position`` among all matches; ``limit=None`` returns every match. Dimensions are filtered before
they are joined to the trajets, and names are looked up only for rows on the requested page.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.countries import country_name
from milepost.functions.services import PLANE, SLEEPER_ROUTE_TYPE, TRAIN, crosses_border
from milepost.functions.text import contains_any
from milepost.operators.joins import (
    ENDPOINTS,
    explode_endpoints,
    endpoint_columns,
    lookup_join,
    join_endpoints,
)
from milepost.operators.numbering import restore_page_order, paginate
from milepost.plans.filters import (
    equals_filter,
    country_filter,
    apply_filters,
    contains_filter,
    filter_by_dimension,
    coverage_aggregates,
)
from milepost.plans.transport_mart import TransportMart

_INTERCITY_KEYWORDS = ("intercite", "intercité", "intercity")
# Supported ``train_kind`` values, mapped to the keywords that identify them in a vehicle name.
TRAIN_KINDS = {
    "tgv": ("tgv", "inoui"),
    "rer": ("rer",),
    **dict.fromkeys(_INTERCITY_KEYWORDS, _INTERCITY_KEYWORDS),
}

ALL_MODES = "all"
_COUNTRY_COLUMNS = endpoint_columns("pays")


def _operator_column() -> Column:
    return F.coalesce("specificite", "type_transport")


def _train_kind_filter(train_kind: str | None) -> Column | None:
    if not train_kind:
        return None
    keywords = TRAIN_KINDS.get(train_kind.strip().lower())
    if keywords is None:
        raise ValueError(
            f"unknown train kind {train_kind!r}; choose from {', '.join(TRAIN_KINDS)}"
        )
    return (F.col("type_transport") == TRAIN) & contains_any("specificite", keywords)


def _vehicle_filters(
    mode: str | None, name: str | None, train_type: int | None
) -> list[Column | None]:
    return [
        equals_filter("type_transport", mode),
        contains_filter("specificite", name),
        equals_filter("train_type", train_type),
    ]


def _filter_by_stations(
    trajets: DataFrame,
    station: DataFrame,
    country: str | None,
    departure_name: str | None,
    arrival_name: str | None,
) -> DataFrame:
    """Keep trajets whose station names contain the given text and that have at least one station in ``country``."""
    for endpoint, name in zip(ENDPOINTS, (departure_name, arrival_name)):
        trajets = filter_by_dimension(
            trajets,
            f"{endpoint}_station_id",
            station,
            contains_filter("station_name", name),
        )
    if not country:
        return trajets
    country_stations = apply_filters(
        station, country_filter(country, "pays")
    ).selectExpr("station_id", "true AS inland")
    matches = join_endpoints(trajets, country_stations, ["station_id"]).filter(
        "departure_inland OR arrival_inland"
    )
    return matches.select(*trajets.columns)


def _get_detailed_page(
    mart: TransportMart, trajets: DataFrame, limit: int | None, offset: int
) -> DataFrame:
    return restore_page_order(
        replace(mart, trajet=paginate(trajets, ["trajet_id"], limit, offset)).detailed,
        limit,
    )


def search_trips(
    mart: TransportMart,
    *,
    type_transport: str | None = None,
    is_night: bool | None = None,
    country: str | None = None,
    operator: str | None = None,
    train_kind: str | None = None,
    departure_station: str | None = None,
    arrival_station: str | None = None,
    limit: int | None = 100,
    offset: int = 0,
) -> DataFrame:
    """Search trajets and return traveller-facing columns. ``country`` matches either station."""
    vehicles = mart.vehicule.withColumn("operator", _operator_column())
    vehicle_filters = (
        equals_filter("type_transport", type_transport),
        equals_filter("operator", operator),
        _train_kind_filter(train_kind),
    )
    matches = filter_by_dimension(
        apply_filters(mart.trajet, equals_filter("is_night", is_night)),
        "vehicule_id",
        vehicles,
        *vehicle_filters,
    )
    matches = _filter_by_stations(
        matches, mart.station, country, departure_station, arrival_station
    )
    aliases = {"station_name": "station", "latitude": "lat", "longitude": "lon"}
    return _get_detailed_page(mart, matches, limit, offset).select(
        "position",
        "trajet_id",
        F.coalesce(*_COUNTRY_COLUMNS).alias("country"),
        _operator_column().alias("operator"),
        "type_transport",
        "specificite",
        *(
            F.col(f"{endpoint}_{old}").alias(f"{endpoint}_{new}")
            for endpoint in ENDPOINTS
            for old, new in aliases.items()
        ),
        "distance_km",
        "co2_kg",
        "is_night",
        crosses_border(*_COUNTRY_COLUMNS).alias("is_cross_border"),
    )


def search_trajets(
    mart: TransportMart,
    *,
    type_transport: str | None = None,
    specificite: str | None = None,
    train_type: int | None = None,
    is_night: bool | None = None,
    country: str | None = None,
    departure_station: str | None = None,
    arrival_station: str | None = None,
    min_distance_km: float | None = None,
    max_distance_km: float | None = None,
    limit: int | None = 1000,
    offset: int = 0,
) -> DataFrame:
    """Search trajets and return full vehicle and station details. Distance bounds are inclusive."""
    matches = apply_filters(
        mart.trajet,
        equals_filter("is_night", is_night),
        None if min_distance_km is None else F.col("distance_km") >= min_distance_km,
        None if max_distance_km is None else F.col("distance_km") <= max_distance_km,
    )
    vehicle_filters = _vehicle_filters(type_transport, specificite, train_type)
    matches = filter_by_dimension(
        matches, "vehicule_id", mart.vehicule, *vehicle_filters
    )
    matches = _filter_by_stations(
        matches, mart.station, country, departure_station, arrival_station
    )
    station_columns = endpoint_columns("station_name", "latitude", "longitude", "pays")
    return _get_detailed_page(mart, matches, limit, offset).select(
        "position",
        *mart.trajet.columns,
        "type_transport",
        "specificite",
        "train_type",
        *station_columns,
    )


def filter_stations_by_mode(mart: TransportMart, type_transport: str) -> DataFrame:
    """Return the stations that are an endpoint of any trajet with the given transport mode."""
    vehicles = mart.vehicule.filter(F.col("type_transport") == type_transport)
    trajets = lookup_join(mart.trajet, vehicles, ["vehicule_id"], "left_semi")
    return mart.station.join(
        explode_endpoints(trajets, ["station_id"]).select("station_id").distinct(),
        "station_id",
        "left_semi",
    )


def search_stations(
    mart: TransportMart,
    *,
    country: str | None = None,
    name: str | None = None,
    type_transport: str | None = None,
    limit: int | None = 5000,
    offset: int = 0,
) -> DataFrame:
    """Search stations, ordering the results by name."""
    stations = (
        filter_stations_by_mode(mart, type_transport)
        if type_transport
        else mart.station
    )
    matches = apply_filters(
        stations, country_filter(country, "pays"), contains_filter("station_name", name)
    )
    return paginate(matches, ["station_name", "station_id"], limit, offset)


def search_vehicles(
    vehicule: DataFrame,
    *,
    type_transport: str | None = None,
    specificite: str | None = None,
    train_type: int | None = None,
    limit: int | None = 5000,
    offset: int = 0,
) -> DataFrame:
    """Search vehicles by mode, name substring and train type."""
    matches = apply_filters(
        vehicule, *_vehicle_filters(type_transport, specificite, train_type)
    )
    return paginate(matches, ["vehicule_id"], limit, offset)


def list_countries(station: DataFrame) -> DataFrame:
    """List the countries that have stations, with their display names."""
    codes = (
        station.filter("pays IS NOT NULL").selectExpr("pays AS country_code").distinct()
    )
    return codes.withColumn("country_name", country_name("country_code"))


def list_operators(
    vehicule: DataFrame, *, type_transport: str | None = None
) -> DataFrame:
    """List operators, identified in this mart by vehicle name, and flag those that run sleeper trains."""
    return (
        apply_filters(vehicule, equals_filter("type_transport", type_transport))
        .groupBy(_operator_column().alias("operator_id"))
        .agg(
            F.bool_or(F.col("train_type").eqNullSafe(SLEEPER_ROUTE_TYPE)).alias(
                "is_night_operator"
            )
        )
    )


def coverage(mart: TransportMart) -> DataFrame:
    """Count the trajets that start or end in each country, for the scopes ``all``, ``train`` and ``avion``."""
    endpoint_country = F.explode(F.array_distinct(F.array(*_COUNTRY_COLUMNS)))
    return (
        mart.detailed.select("type_transport", endpoint_country.alias("country_code"))
        .filter("country_code IS NOT NULL")
        .withColumn("scope", F.explode(F.array(F.lit(ALL_MODES), "type_transport")))
        .groupBy("scope", "country_code")
        .agg(F.count("*").alias("trips"))
    )


def coverage_stats(mart: TransportMart) -> DataFrame:
    """Compute night and cross-border shares for the scopes ``all``, ``train`` and ``avion`` (zero if empty)."""
    scope_filters = {
        ALL_MODES: F.lit(True),
        **{mode: F.col("type_transport") == mode for mode in (TRAIN, PLANE)},
    }
    scope_structs = (
        F.struct(F.lit(name).alias("scope"), *coverage_aggregates(condition))
        for name, condition in scope_filters.items()
    )
    trajets = mart.detailed.withColumn(
        "is_cross_border", crosses_border(*_COUNTRY_COLUMNS)
    )
    return trajets.agg(F.array(*scope_structs).alias("rows")).select(F.inline("rows"))


def totals(mart: TransportMart) -> DataFrame:
    """Return a single row with each table's row count and the number of night trajets."""
    row_counts = (
        mart.trajet.agg(
            F.count("*").alias("total_trajets"),
            F.count_if("is_night").alias("night_trajets"),
        )
        .unionByName(
            mart.vehicule.agg(F.count("*").alias("total_vehicules")),
            allowMissingColumns=True,
        )
        .unionByName(
            mart.station.agg(F.count("*").alias("total_stations")),
            allowMissingColumns=True,
        )
    )
    return row_counts.agg(
        *(
            F.sum(name).alias(name)
            for name in (
                "total_trajets",
                "total_vehicules",
                "total_stations",
                "night_trajets",
            )
        )
    )
