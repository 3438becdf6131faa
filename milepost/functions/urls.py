"""Column expressions for parsing feed URLs and paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.text import ColumnOrName


def last_path_segment(path: ColumnOrName) -> Column:
    """Return the substring after the last slash, or the whole string if there is no slash."""
    return F.substring_index(path, "/", -1)


def file_stem(path: ColumnOrName) -> Column:
    """Return the file name of a path without its extension."""
    return F.regexp_replace(last_path_segment(path), r"\.[^.]*\z", "")


def url_file_name(url: ColumnOrName) -> Column:
    """Return the file name of a URL, without the query string or fragment."""
    return last_path_segment(F.substring_index(F.substring_index(url, "?", 1), "#", 1))


def looks_like_feed(url: ColumnOrName) -> Column:
    """Check whether a URL is likely to serve a timetable feed, based only on the URL string."""
    return F.lower(url).rlike(r"gtfs|\.(zip|csv)\z")
