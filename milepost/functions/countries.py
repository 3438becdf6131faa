"""Country codes, names and bounding boxes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.text import ColumnOrName, as_column, map_lookup

# Short English names by ISO 3166 code.
COUNTRY_NAMES = {
    "AT": "Austria",
    "BE": "Belgium",
    "BG": "Bulgaria",
    "CH": "Switzerland",
    "CZ": "Czechia",
    "DE": "Germany",
    "DK": "Denmark",
    "EE": "Estonia",
    "ES": "Spain",
    "FI": "Finland",
    "FR": "France",
    "GB": "Great Britain",
    "GR": "Greece",
    "HR": "Croatia",
    "HU": "Hungary",
    "IE": "Ireland",
    "IT": "Italy",
    "LT": "Lithuania",
    "LU": "Luxembourg",
    "LV": "Latvia",
    "NL": "Netherlands",
    "NO": "Norway",
    "PL": "Poland",
    "PT": "Portugal",
    "RO": "Romania",
    "SE": "Sweden",
    "SI": "Slovenia",
    "SK": "Slovakia",
}

# Alternative country names used by feed publishers.
COUNTRY_ALIASES = {
    "czech republic": "CZ",
    "deutschland": "DE",
    "french republic": "FR",
    "united kingdom": "GB",
    "britain": "GB",
    "england": "GB",
    "scotland": "GB",
    "wales": "GB",
    "northern ireland": "GB",
}

# Bounding boxes in degrees: south, north, west, east.
COUNTRY_BOUNDING_BOXES = {
    "AT": (46.2, 49.3, 9.3, 17.5),
    "BE": (49.4, 51.7, 2.4, 6.5),
    "CH": (45.7, 47.9, 5.8, 10.6),
    "CZ": (48.5, 51.2, 12.0, 18.9),
    "DE": (47.1, 55.2, 5.6, 15.6),
    "DK": (54.3, 57.9, 8.0, 15.3),
    "ES": (35.8, 43.9, -9.7, 4.6),
    "FI": (59.3, 70.3, 19.0, 32.1),
    "FR": (41.0, 51.7, -5.6, 9.9),
    "GB": (49.7, 59.6, -8.8, 2.2),
    "IE": (51.3, 55.5, -10.6, -5.4),
    "IT": (36.3, 47.2, 6.4, 19.2),
    "NL": (50.7, 53.7, 3.2, 7.3),
    "NO": (57.6, 71.6, 4.0, 31.5),
    "PL": (49.0, 55.2, 14.0, 24.3),
    "PT": (36.8, 42.2, -9.6, -6.2),
    "SE": (55.0, 69.2, 10.4, 24.8),
}


def normalize_country_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a two- or three-letter code, returning null for any other input."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^\p{L}{2,3}\z"), F.upper(trimmed))


def country_code(text: ColumnOrName) -> Column:
    """Resolve free text such as ``fr``, ``Deutschland`` or ``czech_republic`` to a country code, or null if unknown."""
    codes_by_name = {
        name.lower(): code for code, name in COUNTRY_NAMES.items()
    } | COUNTRY_ALIASES
    normalized_name = F.trim(F.regexp_replace(F.lower(text), r"[ _.-]+", " "))
    return F.coalesce(
        normalize_country_code(text), map_lookup(normalized_name, codes_by_name)
    )


def country_name(code: ColumnOrName) -> Column:
    """Return the display name for a country code, falling back to the code itself."""
    return F.coalesce(
        map_lookup(code, {**COUNTRY_NAMES, "UK": COUNTRY_NAMES["GB"]}), code
    )


def plausible_country(
    code: ColumnOrName, lat: ColumnOrName, lon: ColumnOrName, margin: float = 0.5
) -> Column:
    """Return the country code, or null if the point is missing or over ``margin`` degrees outside its bounding box.

    Codes without a bounding box are always returned unchanged.
    """
    padded_bboxes = {
        country: [
            round(bound, 9)
            for bound in (south - margin, north + margin, west - margin, east + margin)
        ]
        for country, (south, north, west, east) in COUNTRY_BOUNDING_BOXES.items()
    }
    bbox = map_lookup(code, padded_bboxes, "array<double>")
    south, north, west, east = (F.get(bbox, i) for i in range(4))
    in_bbox = as_column(lat).between(south, north) & as_column(lon).between(west, east)
    return F.when(bbox.isNull() | in_bbox, as_column(code))
