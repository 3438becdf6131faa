"""Read flight files whose schemas vary by publisher: CSV with coordinates, and Parquet with airport codes."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.services import DEFAULT_PLANE_NAME
from milepost.functions.text import blank_to_null, ends_with, number
from milepost.operators.joins import endpoint_columns, lookup_join
from milepost.sources.columns import identity_layout
from milepost.sources.files import ReadSpec
from milepost.sources.unpack_tasks import CSV, PARQUET, FormatSpec

# Header aliases that publishers use for each column, in priority order.
FLIGHT_HEADERS = {
    "specificite": ("airline", "carrier", "operator", "company"),
    "departure_station": (
        "origin_name",
        "origin",
        "from",
        "departure",
        "dep_name",
        "origin_station",
    ),
    "departure_lat": (
        "origin_lat",
        "dep_lat",
        "from_lat",
        "departure_lat",
        "origin_latitude",
    ),
    "departure_lon": (
        "origin_lon",
        "origin_lng",
        "dep_lon",
        "from_lon",
        "departure_lon",
        "origin_longitude",
    ),
    "departure_country": (
        "origin_country",
        "from_country",
        "departure_country",
        "origin_iso",
    ),
    "arrival_station": (
        "destination_name",
        "destination",
        "to",
        "arrival",
        "arr_name",
        "dest_name",
    ),
    "arrival_lat": (
        "destination_lat",
        "dest_lat",
        "to_lat",
        "arrival_lat",
        "destination_latitude",
    ),
    "arrival_lon": (
        "destination_lon",
        "destination_lng",
        "dest_lon",
        "to_lon",
        "arrival_lon",
        "destination_longitude",
    ),
    "arrival_country": (
        "destination_country",
        "to_country",
        "arrival_country",
        "destination_iso",
    ),
}
OBSERVED_HEADERS = {
    **identity_layout(("adep", "ades", "icao_aircraft_class")),
    "icao_operator": ("icao_operator", "operator", "airline", "carrier"),
}

# Default values for columns missing from a file. The aircraft class defaults to a twin jet.
_MISSING_COLUMN_DEFAULTS = {
    **dict.fromkeys(("specificite", "icao_operator"), DEFAULT_PLANE_NAME),
    **dict.fromkeys(endpoint_columns("station"), "Unknown"),
    "icao_aircraft_class": "L2J",
}
_COORDINATE_COLUMNS = endpoint_columns("lat", "lon")


def _lowercase_header(header: Column) -> Column:
    return F.transform(header, lambda name: F.lower(name))


def has_coordinates(header: Column) -> Column:
    """Check whether a header array contains all four coordinate columns."""
    names = _lowercase_header(header)
    conditions = (
        F.arrays_overlap(names, F.lit(list(FLIGHT_HEADERS[column])))
        for column in _COORDINATE_COLUMNS
    )
    return reduce(operator.and_, conditions)


def has_airports(header: Column) -> Column:
    """Check whether a header array contains both airport code columns."""
    return F.array_contains(_lowercase_header(header), "adep") & F.array_contains(
        _lowercase_header(header), "ades"
    )


def read_flight_tables(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return records from ``.parquet`` files with both airport columns, and metadata for all ``.parquet`` files.

    Schemas are resolved per file, so one file's columns never affect another's rows.
    """
    source_columns = [name for names in OBSERVED_HEADERS.values() for name in names]

    def normalize_header(header: Column) -> Column:
        return F.when(has_airports(header), _lowercase_header(header))

    read_spec = ReadSpec(
        PARQUET,
        (PARQUET,),
        OBSERVED_HEADERS,
        normalize_header,
        source_columns,
        _MISSING_COLUMN_DEFAULTS,
    )
    flights, file_metadata = read_spec.read(files.filter(ends_with("path", ".parquet")))
    return flights.drop("member"), file_metadata


def read_flight_lists(
    files: DataFrame, default_country: str | None = None, format_spec: FormatSpec = CSV
) -> tuple[DataFrame, DataFrame]:
    """Return records from ``.csv`` files with coordinate columns, and metadata for all ``.csv`` files.

    Blank countries fall back to the file's country, then to ``default_country``.
    """

    def normalize_header(header: Column) -> Column:
        return F.when(has_coordinates(header), _lowercase_header(header))

    read_spec = ReadSpec(
        format_spec,
        (CSV,),
        FLIGHT_HEADERS,
        normalize_header,
        absent=_MISSING_COLUMN_DEFAULTS,
    )
    flights, file_metadata = read_spec.read(files.filter(ends_with("path", ".csv")))
    fallback = F.lit(default_country)
    if "country" in files.columns:
        flights = lookup_join(flights, files.select("file_id", "country"), ["file_id"])
        fallback = F.coalesce("country", fallback)
    countries = {
        name: F.coalesce(blank_to_null(name), fallback, name)
        for name in endpoint_columns("country")
    }
    parsed = flights.withColumns(
        countries | {name: number(name) for name in _COORDINATE_COLUMNS}
    )
    return parsed.select("file_id", *FLIGHT_HEADERS), file_metadata
