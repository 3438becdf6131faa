"""Helpers for building test inputs and comparing results. All places, operators and hosts in the tests are fictional."""

import html
import io
import math
import zipfile
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from milepost.folders import Folder
from milepost.sources.gtfs import FEEDS_SCHEMA, GTFS_COLUMNS, gtfs_schema
from milepost.sources.tables import (
    CATALOG_LAYOUT,
    COUNTRY_LIST_LAYOUT,
    FLIGHTS_SCHEMA,
    SOURCE_FILES_SCHEMA,
    with_size_bytes,
)

SCHEMAS = {
    "feeds": FEEDS_SCHEMA,
    **{f"gtfs_{table}": gtfs_schema(table) for table in GTFS_COLUMNS},
    "flights": FLIGHTS_SCHEMA,
    "airports": "ident string, name string, latitude_deg string, longitude_deg string, iso_country string",
    "feed_catalog": ", ".join(
        f"{name} {'bigint' if name == 'row_no' else 'string'}"
        for name in CATALOG_LAYOUT
    ),
    "country_ref": ", ".join(f"{name} string" for name in COUNTRY_LIST_LAYOUT),
    "source_files": SOURCE_FILES_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Disable partition coalescing and automatic broadcast joins so that plans match those for large inputs.
LARGE_INPUT_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

PLACES = {
    "Alder": (48.0, 2.0),
    "Birch": (50.0, 4.0),
    "Cedar": (52.0, 13.0),
    "Dale": (45.0, 9.0),
    "Elm": (48.1, 2.1),
}


def utc_timestamp(month: int, day: int = 1, hour: int = 0) -> datetime:
    return datetime(2025, month, day, hour, tzinfo=UTC)


def great_circle_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute the great-circle distance from the angle between two position vectors."""
    u, v = (
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in (map(math.radians, point) for point in (a, b))
    )
    return 2 * 6371.0 * math.atan2(math.dist(u, v), math.hypot(*map(sum, zip(u, v))))


def write_table(path: Path, table: str, records: Iterable[tuple]) -> None:
    """Write records to one Parquet file with the table's schema, padding short records with nulls."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, record)) for record in records], schema
        ),
        path,
    )


def write_tables(data_dir: Path, *datasets: Mapping[str, list[tuple]]) -> str:
    """Write every input table, concatenating its records from all the given datasets."""
    for table in SCHEMAS:
        write_table(
            data_dir / f"{table}.parquet",
            table,
            [record for dataset in datasets for record in dataset.get(table, [])],
        )
    return str(data_dir)


def make_feed(
    feed_id: int,
    trips: Mapping[str, str],
    url: str = "",
    fetched_at: datetime = utc_timestamp(1),
    route_type: str = "2",
) -> dict:
    """Build a valid French feed with one route. ``trips`` maps each trip ID to its stops, e.g. ``"Alder Birch"``."""
    return {
        "feeds": [
            (
                feed_id,
                url or f"https://feeds.example/{feed_id}.zip",
                "rail",
                "fr",
                "zip",
                fetched_at,
            )
        ],
        "gtfs_routes": [(feed_id, "R", route_type, "TGV 1")],
        "gtfs_trips": [(feed_id, trip_id, "R", "S") for trip_id in trips],
        "gtfs_stop_times": [
            (feed_id, trip_id, stop, str(index), f"{8 + index}:00")
            for trip_id, stops in trips.items()
            for index, stop in enumerate(stops.split())
        ],
        "gtfs_stops": [
            (feed_id, name, name, str(lat), str(lon))
            for name, (lat, lon) in PLACES.items()
        ],
        "gtfs_calendar_dates": [(feed_id, "S", "20250105", "1")],
    }


def make_zip(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            archive.writestr(zipfile.ZipInfo(name), data)
    return buffer.getvalue()


def make_workbook(sheets: Mapping[str, list[list]]) -> bytes:
    """Build a minimal XLSX file with text as shared strings, numbers and times inline, and None as an empty cell."""
    shared_strings: list[str] = []

    def render_cell(column_letter: str, value: object) -> str:
        if isinstance(value, str):
            shared_strings.append(f"<si><t>{html.escape(value)}</t></si>")
            return f'<c r="{column_letter}1" t="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, timedelta):
            return f'<c r="{column_letter}1" s="{1 + value.days}"><v>{value / timedelta(days=1)}</v></c>'
        return "" if value is None else f'<c r="{column_letter}1"><v>{value}</v></c>'

    def render_xml(root: str, children: Iterable[str]) -> str:
        return (
            f'<{root} xmlns="urn:main" xmlns:r="urn:links">{"".join(children)}</{root}>'
        )

    parts = {
        f"xl/{index}.xml": render_xml(
            "worksheet",
            (
                f"<row>{''.join(map(render_cell, 'ABCDEFGH', row))}</row>"
                for row in rows
            ),
        )
        for index, rows in enumerate(sheets.values())
    }
    custom_formats = '<numFmt numFmtId="164" formatCode="0 &quot;each&quot;"/><numFmt numFmtId="165" formatCode="[H]:mm"/>'
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (164, 21, 165))
    parts["xl/styles.xml"] = render_xml(
        "styleSheet",
        [f"<numFmts>{custom_formats}</numFmts><cellXfs>{styles}</cellXfs>"],
    )
    parts["xl/sharedStrings.xml"] = render_xml("sst", shared_strings)
    parts["xl/workbook.xml"] = render_xml(
        "workbook",
        (f'<sheet name="{name}" r:id="{n}"/>' for n, name in enumerate(sheets)),
    )
    relationships = (
        f'<Relationship Id="{n}" Target="{n}.xml"/>' for n in range(len(sheets))
    )
    return make_zip(
        {
            **parts,
            "xl/_rels/workbook.xml.rels": render_xml("Relationships", relationships),
        }
    )


def make_parquet(row_group_size: int | None = None, **columns: list) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, row_group_size)
    return buffer.getvalue()


def write_files(base_dir: Path, contents: Mapping[str, str | bytes]) -> str:
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(base_dir)


def make_feed_members(
    trips: Mapping[str, str], route_type: str = "2"
) -> dict[str, str]:
    """Return the GTFS tables from ``make_feed`` as CSV text, keyed by file name."""
    tables = make_feed(0, trips, route_type=route_type)
    return {
        f"{table}.txt": "\n".join(
            map(
                ",".join, [columns, *(record[1:] for record in tables[f"gtfs_{table}"])]
            )
        )
        for table, columns in GTFS_COLUMNS.items()
        if f"gtfs_{table}" in tables
    }


def make_delivered_files(spark: SparkSession, *files: tuple) -> DataFrame:
    """Build a DataFrame of files from ``(path, content)`` or ``(path, content, modified_at)``, with IDs starting at 1."""
    records = [
        (file_id, path, *(modified_at or [utc_timestamp(1)]), content)
        for file_id, (path, content, *modified_at) in enumerate(files, 1)
    ]
    return with_size_bytes(
        make_df(
            spark,
            records,
            "file_id bigint, path string, modified_at timestamp, content binary",
        )
    )


def make_df(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow. Unlike one created from a list, it can be read without Python workers."""
    names = [column.split()[0] for column in schema.split(",")]
    columns = list(zip(*records)) or [[] for _ in names]
    return spark.createDataFrame(pa.table(dict(zip(names, map(list, columns)))), schema)


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples. Floats are rounded and placed last in the sort key so noise cannot reorder rows."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        return exact_key, [
            (value is None, value and round(value, 5))
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        for name, a, b in zip(actual.column_names, actual_row, expected_row):
            is_close = (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            )
            assert a == b or is_close, f"{name} differs:\n{actual_row}\n{expected_row}"


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def group_by_label(labels: Iterable[tuple]) -> set[frozenset]:
    """Group ``(member, label)`` pairs by label and return the member sets without their labels."""
    groups: dict = {}
    for member, label in labels:
        groups.setdefault(label, set()).add(member)
    return set(map(frozenset, groups.values()))


def brute_force_components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    """Compute connected components by brute force."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plan_stages(df: DataFrame) -> list[tuple[int, list[str]]]:
    """Run a query without automatic broadcast joins and return each shuffle's records written and map-side operators."""
    stages = []

    def visit(node, operators: list[str]) -> None:
        name = node.nodeName()
        if name == "Exchange":
            stages.append(
                (node.metrics().apply("shuffleRecordsWritten").value(), operators := [])
            )
        operators.append(node.simpleString(100))
        if name == "AdaptiveSparkPlan":
            visit(node.executedPlan(), operators)
        elif name.endswith("QueryStage"):
            visit(node.plan(), operators)
        for index in range(node.children().size()):
            visit(node.children().apply(index), operators)

    with configured(df.sparkSession, LARGE_INPUT_CONF):
        df = df.select("*")
        df.collect()
        visit(df._jdf.queryExecution().executedPlan(), [])
    return stages


def sorts_while_scanning(df: DataFrame, column: str) -> bool:
    """Return whether a stage that scans ``column`` from files also sorts its rows, regardless of input size."""
    stages = (operators for _, operators in plan_stages(df))
    scan_stages = [
        operators
        for operators in stages
        if any(op.startswith("FileScan") and column in op for op in operators)
    ]
    assert scan_stages
    return any(op.startswith("Sort") for operators in scan_stages for op in operators)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def _crash_at_marker(load: int, folder_ending: str, marked: bool):
    original_mark, crash_markers = Folder.mark, []

    def mark_with_crash(folder: Folder, marker: str) -> None:
        is_commit_marker = marker in (
            f"{load}.replaced",
            f"{load}.appended",
        ) and folder.path.endswith(f"{folder_ending}/_loads")
        if marked or not is_commit_marker:
            original_mark(folder, marker)
        if is_commit_marker:
            crash_markers.append(marker)
            raise SimulatedCrash

    with mock.patch.object(Folder, "mark", mark_with_crash), pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        yield
    assert crash_markers


def crash_before_publishing(load: int, folder_ending: str = ""):
    """Simulate a crash after a load writes its tables but before it writes its commit marker."""
    return _crash_at_marker(load, folder_ending, marked=False)


def crash_after_publishing(load: int, folder_ending: str = ""):
    """Simulate a crash right after a load is committed, before a streaming query can checkpoint it."""
    return _crash_at_marker(load, folder_ending, marked=True)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
