"""Column expressions for transport modes, service classes, night train detection and emissions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.text import ColumnOrName, as_column, contains_any, null_to_empty
from milepost.settings import TransportSettings, parse_int_ranges

# Transport mode values stored in the mart, and the default classes for unnamed services.
TRAIN = "train"
PLANE = "avion"
DEFAULT_TRAIN_NAME = "Train"
DEFAULT_PLANE_NAME = "Avion"

SLEEPER_ROUTE_TYPE = 105

# Route name keywords mapped to service classes; the first match takes precedence.
SERVICE_CLASSES = {
    "tgv": "TGV",
    "rer": "RER",
    "intercite": "Intercite",
    "intercity": "Intercity",
    "ter": "TER",
    "ice": "ICE",
    "thaly": "Thalys",
    "eurostar": "Eurostar",
    "night": "Night",
    "nuit": "Night",
}

# Keywords that indicate a night train.
NIGHT_KEYWORDS = ("night", "nuit", "noct", "sleeper", "sleeping", "couchette")


def in_ranges(value: ColumnOrName, ranges: str) -> Column:
    """Check whether an integer falls within a range specification such as ``"2,100-117"``."""
    allowed_values = parse_int_ranges(ranges)
    return as_column(value).isin(allowed_values) if allowed_values else F.lit(False)


def transport_type(route_type: ColumnOrName, settings: TransportSettings) -> Column:
    """Map a route type to its transport mode, or null for buses, trams, ferries and unknown types."""
    is_train = in_ranges(route_type, settings.train_route_types)
    return F.when(is_train, TRAIN).when(
        in_ranges(route_type, settings.air_route_types), PLANE
    )


def service_class(label: ColumnOrName) -> Column:
    """Return the service class for a train label, or null. Uses substring matching, so Winterthur matches TER."""
    lowered = F.lower(label)
    return F.coalesce(
        *(
            F.when(lowered.contains(keyword), name)
            for keyword, name in SERVICE_CLASSES.items()
        )
    )


def hints_at_night(label: ColumnOrName) -> Column:
    """Check whether a label contains a night train keyword. Returns false for null input."""
    return contains_any(null_to_empty(label), NIGHT_KEYWORDS)


def estimated_co2_kg(settings: TransportSettings) -> Column:
    """Estimate a trip's CO2 emissions as distance times the emission factor for its mode, class or train type."""

    def matches_class(route_types: str, *class_names: str) -> Column:
        return F.col("specificite").isin(*class_names) | in_ranges(
            "train_type", route_types
        )

    emission_factor = (
        F.when(F.col("transport_type") == PLANE, settings.co2_air)
        .when(
            matches_class(settings.high_speed_route_types, "TGV"),
            settings.co2_high_speed,
        )
        .when(
            matches_class(settings.intercity_route_types, "Intercite", "Intercity"),
            settings.co2_intercity,
        )
        .when(
            matches_class(settings.suburban_route_types, "RER"), settings.co2_suburban
        )
        .otherwise(settings.co2_other_train)
    )
    return F.col("distance_km") * emission_factor


def crosses_border(country_a: ColumnOrName, country_b: ColumnOrName) -> Column:
    """Return true if both countries are non-null and differ, otherwise false."""
    return F.coalesce(as_column(country_a) != as_column(country_b), F.lit(False))
