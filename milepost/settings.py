"""Configuration for the rail mart, the transport mart and feed selection."""

import re
from dataclasses import dataclass, field

# Basic and extended GTFS route types, as range strings.
TRAIN_ROUTE_TYPES = "2,100-117"
AIR_ROUTE_TYPES = "1100-1107"
RAIL_MART_ROUTE_TYPES = "2,100-117,1100"

# Countries whose airports are treated as European.
FLIGHT_COUNTRIES = tuple(
    "AT BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IS IT LI LT LU LV MT NL NO PL PT RO SE SI SK".split()
)
# Countries for which each mart selects catalog feeds.
RAIL_COUNTRIES = tuple("AT BE DE DK ES FR GB IT NL NO PL SE".split())
TRANSPORT_COUNTRIES = tuple("AT BE DE DK ES FI FR GB IT NL NO PL SE".split())

_RANGE_PATTERN = re.compile(r"(\d+)(?:\s*-\s*(\d+))?")


def parse_int_ranges(text: str) -> list[int]:
    """Parse a range string such as ``"2,100-117"`` into sorted, distinct integers. Bounds may be reversed."""
    values: set[int] = set()
    for part in filter(None, map(str.strip, text.split(","))):
        match = _RANGE_PATTERN.fullmatch(part)
        if not match:
            raise ValueError(f"{part!r} in {text!r} is neither a number nor a range")
        low, high = sorted((int(match[1]), int(match[2] or match[1])))
        values.update(range(low, high + 1))
    return sorted(values)


def option(default, description: str):
    """Declare a settings field whose description is also used as CLI help text."""
    return field(default=default, metadata={"help": description})


@dataclass(frozen=True)
class TransportSettings:
    """Settings for the transport (rail and air) mart."""

    min_distance_km: float = option(100.0, "shortest trip that is kept")
    detour_factor: float = option(1.3, "track length per kilometre of great circle")
    min_on_great_circle: bool = option(
        False, "hold the great circle, not the final distance, against the minimum"
    )
    co2_air: float = option(0.1008, "kg of CO2 per kilometre by plane")
    co2_high_speed: float = option(
        0.0029, "kg of CO2 per kilometre by high-speed train"
    )
    co2_intercity: float = option(0.009, "kg of CO2 per kilometre by intercity train")
    co2_suburban: float = option(0.0277, "kg of CO2 per kilometre by suburban train")
    co2_other_train: float = option(0.009, "kg of CO2 per kilometre by any other train")
    high_speed_route_types: str = option(
        "101", "route types that emit like high-speed trains, as range text"
    )
    intercity_route_types: str = option(
        "102-103", "route types that emit like intercity trains, as range text"
    )
    suburban_route_types: str = option(
        "109", "route types that emit like suburban trains, as range text"
    )
    train_route_types: str = option(
        TRAIN_ROUTE_TYPES, "route types that are trains, as range text"
    )
    air_route_types: str = option(
        AIR_ROUTE_TYPES, "route types that are flights, as range text"
    )
    include_times: bool = option(
        False, "add departure and arrival times to timetable trips"
    )
    read_workbooks: bool = option(
        False, "read XLSX workbooks among the input files as night-train feeds"
    )
    fill_missing_country: bool = option(
        True, "give stops without a country the country of their feed"
    )
    default_feed_country: str | None = option(None, "country of feeds that state none")
    country_box_margin: float | None = option(
        None, "clear the country of stops this many degrees outside it"
    )
    default_flight_country: str | None = option(
        None, "country of airports that state none"
    )
    commercial_flights_only: bool = option(
        True, "keep only airline jets and turboprops"
    )
    flight_countries: tuple[str, ...] = option(
        FLIGHT_COUNTRIES, "countries of both airports; empty means all"
    )


@dataclass(frozen=True)
class RailSettings:
    """Settings for the rail mart."""

    min_distance_km: float = option(
        100.0, "shortest link that is kept; links of length 0 never are"
    )
    detour_factor: float = option(1.3, "track length per kilometre of great circle")
    route_types: str = option("", "route types to keep, as range text; empty means all")
    keep_unknown_route_type: bool = option(
        True, "let routes without a readable type pass the route type filter"
    )
    night_route_types: str = option(
        "", "route types that always count as night trains, as range text"
    )
    night_by_time: bool = option(
        True, "count departures from 20:00 to 05:59 as night trains"
    )
    require_times: bool = option(True, "drop segments that lack a time")
    drop_unlocated_first: bool = option(
        False, "drop segments with an unlocated end before choosing among copies"
    )
    drop_circular: bool = option(False, "drop trips that end where they start")
    unify_stations: bool = option(
        True, "give stations one name and one point by majority vote"
    )
    unify_countries: tuple[str, ...] = option(
        (), "countries whose stations are unified; empty means all"
    )


EXTENDED_RAIL = RailSettings(
    min_distance_km=0,
    route_types=RAIL_MART_ROUTE_TYPES,
    night_route_types="105",
    drop_circular=True,
    unify_countries=("FR", "DE"),
)


@dataclass(frozen=True)
class FeedChoice:
    """Feed selection criteria for a rail run."""

    countries: tuple[str, ...] = option(RAIL_COUNTRIES, "target countries")
    per_country: int = option(1, "catalogue feeds per country")
    feed_ids: tuple[str, ...] = option(
        (), "catalogue ids to take instead of the best per country"
    )
    max_feeds: int = option(40, "cap on the whole list of sources; 0 means all")


@dataclass(frozen=True)
class CatalogPicks:
    """Selection criteria for catalog feeds that a transport run loads in addition to its listed inputs."""

    countries: tuple[str, ...] = option(TRANSPORT_COUNTRIES, "target countries")
    per_country: int = option(3, "catalogue feeds per country")


@dataclass(frozen=True)
class JourneyRules:
    """Earliest departure time and minimum transfer time for journey planning."""

    start_seconds: int = option(
        6 * 3600, "earliest departure from the hub, in seconds of the service day"
    )
    change_seconds: int = option(
        300, "least time between arriving at a station and leaving it on another ride"
    )
