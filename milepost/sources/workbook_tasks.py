"""Parse XLSX worksheets into string records on executors."""

import math
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORKBOOK_PART = "xl/workbook.xml"

# Accepted sheet names for each GTFS file.
_SHEET_NAMES = {
    "routes.txt": ("routes", "route", "gtfs_routes"),
    "trips.txt": ("trips", "trip", "gtfs_trips"),
    "stop_times.txt": (
        "stop_times",
        "stoptimes",
        "stop_time",
        "gtfs_stop_times",
        "trip_stop",
        "tripstops",
    ),
    "stops.txt": ("stops", "stop", "gtfs_stops"),
}
_MEMBER_BY_SHEET = {
    sheet: member for member, sheets in _SHEET_NAMES.items() for sheet in sheets
}

# Built-in Office Open XML number formats that include hours.
_TIME_FORMAT_IDS = ("18", "19", "20", "21", "22", "46")
# Matches the non-placeholder parts of a format code: quoted and escaped text, padding, colours, locales and conditions.
_FORMAT_DECORATION = re.compile(r'"[^"]*"|[\\_*].|\[(?!h+\])[^\]]*\]')


def _find_elements(
    workbook: zipfile.ZipFile, part: str, xpath: str
) -> list[ElementTree.Element]:
    return (
        ElementTree.parse(workbook.open(part)).findall(xpath)
        if part in workbook.namelist()
        else []
    )


def _iter_elements(
    workbook: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    for _, element in ElementTree.iterparse(workbook.open(part)):
        if element.tag.rpartition("}")[2] == tag:
            yield element
            element.clear()


def _extract_text(string: ElementTree.Element) -> str:
    return "".join(
        element.text or ""
        for xpath in ("{*}t", "{*}r/{*}t")
        for element in string.iterfind(xpath)
    )


def _find_time_styles(workbook: zipfile.ZipFile) -> set[int]:
    is_time_format = dict.fromkeys(_TIME_FORMAT_IDS, True)
    for custom_format in _find_elements(
        workbook, "xl/styles.xml", "{*}numFmts/{*}numFmt"
    ):
        is_time_format[custom_format.get("numFmtId")] = "h" in _FORMAT_DECORATION.sub(
            "", custom_format.get("formatCode", "").lower()
        )
    styles = _find_elements(workbook, "xl/styles.xml", "{*}cellXfs/{*}xf")
    return {
        index
        for index, style in enumerate(styles)
        if is_time_format.get(style.get("numFmtId"))
    }


def _value(
    cell: ElementTree.Element, shared_strings: list[str], time_styles: set[int]
) -> str:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{cell.tag[:-1]}v")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell))
    if not raw_value or cell_type == "e":
        return ""
    if cell_type != "n":
        return shared_strings[int(raw_value)] if cell_type == "s" else raw_value
    if int(cell.get("s", 0)) not in time_styles:
        return np.format_float_positional(float(raw_value) + 0.0, trim="-")
    minutes, seconds = divmod(math.floor(abs(float(raw_value)) * 86_400 + 0.5), 60)
    return f"{'-' * (float(raw_value) < 0)}{minutes // 60:02}:{minutes % 60:02}:{seconds:02}"


def _iter_rows(
    workbook: zipfile.ZipFile,
    part: str,
    shared_strings: list[str],
    time_styles: set[int],
) -> Iterator[list[str]]:
    for row in _iter_elements(workbook, part, "row"):
        fields: list[str] = []
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")[-3:]
            column = sum(
                (ord(letter) - ord("A") + 1) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            fields += [""] * (column - 1 - len(fields))
            fields.append(_value(cell, shared_strings, time_styles))
        if any(fields):
            yield fields


def read_feed_sheets(
    workbook: zipfile.ZipFile,
) -> Iterator[tuple[str, int, Iterator[list[str]]]]:
    """Yield the member name, size and records of the first sheet matching each GTFS file.

    Numbers with a time format are rendered as ``HH:MM:SS`` (hours may exceed 23); other numbers use their shortest
    decimal representation. Formula cells yield their cached result, and error cells yield an empty string.
    """
    rels = ElementTree.parse(workbook.open("xl/_rels/workbook.xml.rels")).getroot()
    targets = {
        rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.get("Target", "")))[
            1:
        ]
        for rel in rels
    }
    parts: dict[str, str] = {}
    for sheet in ElementTree.parse(workbook.open(WORKBOOK_PART)).iterfind(
        ".//{*}sheet"
    ):
        tokens = re.findall(
            r"[^ _.,;-]+", sheet.attrib["name"].lower().replace(".txt", "")
        )
        if member := _MEMBER_BY_SHEET.get("_".join(tokens)):
            rel_ids = [value for name, value in sheet.items() if name.endswith("}id")]
            parts.setdefault(member, targets[rel_ids[0]])
    strings_part = "xl/sharedStrings.xml"
    shared_strings = (
        list(map(_extract_text, _iter_elements(workbook, strings_part, "si")))
        if strings_part in workbook.namelist()
        else []
    )
    time_styles = _find_time_styles(workbook)
    for member, part in parts.items():
        yield member, workbook.getinfo(part).file_size, _iter_rows(
            workbook, part, shared_strings, time_styles
        )
