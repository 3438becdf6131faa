"""Cleaning and parsing of string columns."""

import json
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_NUMBER_PATTERN = r"^ *-?[0-9]+([.,][0-9]+)? *\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return F.trim(null_to_empty(text)) == ""


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank strings with null, leaving other values unchanged."""
    return F.when(F.trim(text) != "", as_column(text))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim a string, returning null if it is blank."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def stated(text: ColumnOrName) -> Column:
    """Trim a string, returning null for blanks and the ``nan`` (case-insensitive) that exports put in empty cells."""
    trimmed = F.trim(text)
    return F.when(~F.lower(trimmed).isin("", "nan"), trimmed)


def is_number(text: ColumnOrName) -> Column:
    """Check whether a string is a plain decimal number, allowing a dot or comma separator and surrounding spaces."""
    return as_column(text).rlike(_NUMBER_PATTERN)


def number(text: ColumnOrName) -> Column:
    """Parse a string as a double, normalizing -0 to 0. Returns null for invalid input."""
    return F.when(
        is_number(text),
        F.replace(text, F.lit(","), F.lit(".")).try_cast("double") + 0.0,
    )


def truncate_to_int(numeric_text: ColumnOrName) -> Column:
    """Truncate an already validated numeric string toward zero. Returns null on 32-bit overflow."""
    return F.substring_index(F.substring_index(numeric_text, ".", 1), ",", 1).try_cast(
        "int"
    )


def integer(text: ColumnOrName) -> Column:
    """Parse a string as an integer, truncating toward zero. Returns null for invalid input or 32-bit overflow."""
    return F.when(is_number(text), truncate_to_int(text))


def title_case(text: ColumnOrName) -> Column:
    """Trim a string and capitalize each word. Only spaces count as word delimiters."""
    return F.initcap(F.lower(F.trim(text)))


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether any keyword occurs as a case-insensitive substring. Returns null for null input."""
    return F.lower(text).rlike(
        "|".join(re.escape(keyword.lower()) for keyword in keywords)
    )


def ends_with(text: ColumnOrName, suffix: str) -> Column:
    """Check whether a string ends with ``suffix``, ignoring case."""
    return F.lower(text).endswith(suffix.lower())


def map_lookup(
    key: ColumnOrName, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Look up a key in a small mapping, or return null. The mapping is constant-folded into one literal in the plan."""
    map_literal = F.from_json(F.lit(json.dumps(mapping)), f"map<string,{value_type}>")
    return F.try_element_at(map_literal, key)
