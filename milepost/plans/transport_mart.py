"""The train and flight mart: station and vehicle dimensions, and one trajet fact row per vehicle and station pair."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import round_coordinate
from milepost.functions.text import blank_to_null, trim_to_null
from milepost.operators.constraints import TableSpec, check_constraints, build_rules
from milepost.operators.joins import (
    ENDPOINTS,
    endpoint_columns,
    lookup_join,
    join_endpoints,
)
from milepost.operators.lineage import checkpoint, run_concurrently, scratch_tables
from milepost.operators.numbering import with_row_number
from milepost.operators.selection import first_per_group
from milepost.plans.transport_trips import METRIC_COLUMNS, TRIP_COLUMNS

STATION = TableSpec(
    "station",
    "station_id",
    required=("latitude", "longitude"),
    widths={"stop_id": 128, "station_name": 256, "pays": 8},
)
VEHICULE = TableSpec(
    "vehicule",
    "vehicule_id",
    required=("type_transport",),
    widths={"type_transport": 16, "specificite": 256},
)
TRAJET = TableSpec(
    "trajet",
    "trajet_id",
    dimensions={
        "vehicule_id": VEHICULE,
        **dict.fromkeys(endpoint_columns("station_id"), STATION),
    },
)
TABLES = (STATION, VEHICULE, TRAJET)

_STATION_ORDER = ("station_name", "latitude", "longitude", "pays")
_VEHICLE_KEY = ("type_transport", "specificite", "train_type")
_TRAJET_KEY = ("vehicule_id", *endpoint_columns("station_id"))


@dataclass(frozen=True)
class TransportMart:
    """The dimension and fact tables of the transport mart."""

    station: DataFrame
    vehicule: DataFrame
    trajet: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name, dimensions first."""
        return {table.name: getattr(self, table.name) for table in TABLES}

    def stored(self) -> "TransportMart":
        """Materialize the mart as scratch tables so the planner has size statistics, as for a published mart."""
        return TransportMart(*scratch_tables(*self.tables().values()))

    @cached_property
    def detailed(self) -> DataFrame:
        """Trajets joined to their vehicle and both stations, with station columns prefixed by endpoint."""
        return join_endpoints(
            lookup_join(self.trajet, self.vehicule, ["vehicule_id"]),
            self.station,
            ["station_id"],
        )

    def named(self, *extra_exprs: str) -> DataFrame:
        """Return trajets with their vehicle and station names, plus the SQL expressions in ``extra_exprs``."""
        trajet_columns = [
            name for name in self.trajet.columns if name not in extra_exprs
        ]
        station_exprs = (
            f"{endpoint}_station_name AS {endpoint}_station" for endpoint in ENDPOINTS
        )
        return self.detailed.selectExpr(
            *trajet_columns,
            "type_transport",
            "specificite",
            *station_exprs,
            *extra_exprs,
        )

    def violations(self) -> DataFrame:
        """Count the rows that violate each primary key, foreign key and column length constraint."""
        return check_constraints(self.tables(), build_rules(TABLES))

    def load_checks(self, existing: "TransportMart") -> DataFrame:
        """Count violations per ``load_mode``: replacing ``existing`` with this mart, or appending this mart as is."""
        appended = TransportMart(
            **{
                name: df.union(existing.tables()[name])
                for name, df in self.tables().items()
            }
        )
        replace_violations = self.violations().selectExpr("'replace' AS load_mode", "*")
        return replace_violations.union(
            appended.violations().selectExpr("'append' AS load_mode", "*")
        )


def _station_join_key(prefix: str = "") -> Column:
    """Return a station's natural key as a struct, which makes joins on it null-safe."""
    return F.struct(
        F.lower(f"{prefix}station_name").alias("name"),
        *(f"{prefix}{name}" for name in _STATION_ORDER[1:]),
    )


def _aggregate_connections(
    trips: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Group trips that differ only in their IDs, storing the count in ``trips``.

    Hubs have many trips but few distinct connections, so this keeps downstream joins and aggregations small
    and avoids skew.
    """

    def build_station_struct(endpoint: str) -> Column:
        return F.struct(
            blank_to_null(f"{endpoint}_stop_id").alias("stop_id"),
            trim_to_null(f"{endpoint}_station").alias("station_name"),
            round_coordinate(f"{endpoint}_lat").alias("latitude"),
            round_coordinate(f"{endpoint}_lon").alias("longitude"),
            F.upper(trim_to_null(f"{endpoint}_country")).alias("pays"),
        ).alias(endpoint)

    trip_counts = trips.groupBy(*TRIP_COLUMNS, *extra_keys).agg(
        F.count("*").alias("trips")
    )
    trip_counts = trip_counts.withColumnRenamed("transport_type", "type_transport")
    return trip_counts.select(
        *_VEHICLE_KEY,
        *METRIC_COLUMNS,
        *map(build_station_struct, ENDPOINTS),
        *extra_keys,
        "trips",
    )


def _deduplicate_stations(connections: DataFrame) -> DataFrame:
    stations = connections.select(F.inline(F.array(*ENDPOINTS)))
    return first_per_group(
        stations,
        [F.lower("station_name"), *_STATION_ORDER[1:]],
        ["stop_id", "station_name"],
    )


def _deduplicate_vehicles(connections: DataFrame) -> DataFrame:
    return connections.select(*_VEHICLE_KEY).distinct()


def _with_dimension_ids(
    connections: DataFrame, stations: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Look up each connection's vehicle ID and both station IDs, putting the smaller station ID first."""
    vehicle_key = F.struct(*_VEHICLE_KEY).alias("vehicle")
    station_keys = (
        _station_join_key(f"{endpoint}.").alias(f"{endpoint}_identity")
        for endpoint in ENDPOINTS
    )
    keyed = connections.select("*", vehicle_key, *station_keys).drop(
        *ENDPOINTS, *_VEHICLE_KEY
    )
    keyed = lookup_join(keyed, vehicles.select(vehicle_key, "vehicule_id"), ["vehicle"])
    keyed = join_endpoints(
        keyed,
        stations.select(_station_join_key().alias("identity"), "station_id"),
        ["identity"],
    )
    departure_col, arrival_col = endpoint_columns("station_id")
    return keyed.withColumns(
        {
            departure_col: F.least(departure_col, arrival_col),
            arrival_col: F.greatest(departure_col, arrival_col),
        }
    )


def _build_trajet_rows(
    connections: DataFrame, stations: DataFrame, vehicles: DataFrame
) -> DataFrame:
    candidates = _with_dimension_ids(connections, stations, vehicles).select(
        "vehicule_id",
        "is_night",
        *endpoint_columns("station_id"),
        "distance_km",
        "co2_kg",
    )
    return first_per_group(
        candidates, _TRAJET_KEY, ["distance_km", "co2_kg", "is_night"]
    )


def build_stations(trips: DataFrame) -> DataFrame:
    """Build the station dimension: one row per case-insensitive name, rounded coordinates and country."""
    return with_row_number(
        _deduplicate_stations(_aggregate_connections(trips)),
        _STATION_ORDER,
        STATION.key,
    )


def build_vehicles(trips: DataFrame) -> DataFrame:
    """Build the vehicle dimension: one row per mode, service class and train type."""
    return with_row_number(
        _deduplicate_vehicles(
            trips.withColumnRenamed("transport_type", "type_transport")
        ),
        _VEHICLE_KEY,
        VEHICULE.key,
    )


def _assign_surrogate_keys(
    rows: DataFrame,
    table: TableSpec,
    identity: Column,
    order: Sequence[str],
    earlier: TransportMart | None,
) -> DataFrame:
    """Return rows whose natural key (``identity``) is not in ``earlier``, with IDs starting after its maximum ID."""
    if earlier is None:
        return with_row_number(rows, order, table.key)
    existing_rows = earlier.tables()[table.name]
    new_rows = rows.withColumn("identity", identity).join(
        existing_rows.select(identity.alias("identity")), "identity", "left_anti"
    )
    return with_row_number(
        new_rows.drop("identity"),
        order,
        table.key,
        after=existing_rows.agg(F.max(table.key)).first()[0] or 0,
    )


def build_mart(trips: DataFrame, earlier: TransportMart | None = None) -> TransportMart:
    """Build the mart from long-distance trips.

    Both directions are merged into one trajet, which takes the metrics of its shortest trip. Given an ``earlier``
    mart, return only the rows to append; existing rows keep their IDs and values.
    """
    connections = checkpoint(_aggregate_connections(trips))
    stations, vehicles = run_concurrently(
        trips.sparkSession,
        partial(
            _assign_surrogate_keys,
            _deduplicate_stations(connections),
            STATION,
            _station_join_key(),
            _STATION_ORDER,
            earlier,
        ),
        partial(
            _assign_surrogate_keys,
            _deduplicate_vehicles(connections),
            VEHICULE,
            F.struct(*_VEHICLE_KEY),
            _VEHICLE_KEY,
            earlier,
        ),
    )
    dimensions = (stations, vehicles)
    if earlier is not None:
        dimensions = (earlier.station.union(stations), earlier.vehicule.union(vehicles))
    trajets = _assign_surrogate_keys(
        _build_trajet_rows(connections, *dimensions),
        TRAJET,
        F.struct(*_TRAJET_KEY),
        _TRAJET_KEY,
        earlier,
    )
    return TransportMart(stations, vehicles, trajets)


def count_trips(mart: TransportMart, **trip_groups: DataFrame) -> DataFrame:
    """Return each trajet with its source trip counts, one column per named group of trips."""
    tagged_trips = (
        trips.select(*TRIP_COLUMNS, F.lit(name).alias("group"))
        for name, trips in trip_groups.items()
    )
    counts = (
        _with_dimension_ids(
            _aggregate_connections(reduce(DataFrame.union, tagged_trips), ["group"]),
            mart.station,
            mart.vehicule,
        )
        .groupBy(*_TRAJET_KEY)
        .agg(
            *(
                F.sum(F.when(F.col("group") == name, F.col("trips"))).alias(name)
                for name in trip_groups
            )
        )
    )
    return (
        mart.trajet.join(counts, list(_TRAJET_KEY), "left")
        .select(*mart.trajet.columns, *trip_groups)
        .fillna(0, list(trip_groups))
    )
