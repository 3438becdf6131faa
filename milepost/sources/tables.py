"""Load a run's input tables by name from a single folder."""

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.folders import Folder
from milepost.sources.columns import (
    conform_to_layout,
    empty_dataframe,
    read_csv,
    identity_layout,
)
from milepost.sources.gtfs import (
    FEEDS_SCHEMA,
    GTFS_COLUMNS,
    REQUIRED_TABLES,
    Timetable,
    gtfs_schema,
)

FLIGHTS_SCHEMA = "flight_id bigint, first_seen timestamp, adep string, ades string, icao_operator string, icao_aircraft_class string"
SOURCE_FILES_SCHEMA = (
    "file_id bigint, kind string, path string, modified_at timestamp, content binary"
)
DELIVERED_FILES_SCHEMA = (
    "file_id bigint, path string, modified_at timestamp, content binary"
)

COUNTRY_LIST_LAYOUT = identity_layout(
    (
        "cntr_id",
        "name_engl",
        "name_fren",
        "iso3_code",
        "eu_stat",
        "efta_stat",
        "cc_stat",
    )
)

# Catalog columns and their header aliases in published CSV exports.
CATALOG_LAYOUT = {
    **identity_layout(
        (
            "row_no",
            "id",
            "data_type",
            "provider",
            "is_official",
            "name",
            "note",
            "status",
        )
    ),
    "country_code": ("country_code", "location.country_code", "countryCode"),
    "municipality": ("municipality", "location.municipality"),
    "url_latest": ("url_latest", "urls.latest"),
    "url_direct": ("url_direct", "urls.direct_download", "download_url", "url"),
}

_SCHEMAS = {
    "feeds": FEEDS_SCHEMA,
    "flights": FLIGHTS_SCHEMA,
    "source_files": SOURCE_FILES_SCHEMA,
    "delivered_files": DELIVERED_FILES_SCHEMA,
    **{f"gtfs_{table}": gtfs_schema(table) for table in GTFS_COLUMNS},
}

# A streaming query cannot add partitions as its input grows. This is roughly 700,000 stop times per partition.
_STOP_TIME_BYTES_PER_PARTITION = 4 << 20


def with_size_bytes(files: DataFrame) -> DataFrame:
    """Add ``size_bytes`` to delivered files; null content has size 0."""
    return files.withColumn(
        "size_bytes", F.coalesce(F.length("content"), F.lit(0)).cast("bigint")
    )


class Tables:
    """Reader for a folder with one ``<name>.parquet`` file or directory per table.

    The airport list, country list and feed catalog may also be raw ``<name>.csv`` exports. Calendars, the
    country list, the catalog and delivered files are optional and load as empty DataFrames when missing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def has(self, name: str) -> bool:
        """Check whether the table exists as Parquet or CSV."""
        return any(
            (self.folder / f"{name}.{extension}").exists()
            for extension in ("parquet", "csv")
        )

    def _declared(self, name: str, optional: bool = False) -> DataFrame:
        if optional and not self.has(name):
            return empty_dataframe(self.spark, _SCHEMAS[name])
        return self.spark.read.schema(_SCHEMAS[name]).parquet(
            f"{self.folder.path}/{name}.parquet"
        )

    def _as_published(self, name: str) -> DataFrame:
        csv_file = self.folder / f"{name}.csv"
        if csv_file.exists():
            return read_csv(self.spark, csv_file.path)
        return self.spark.read.parquet(f"{self.folder.path}/{name}.parquet")

    def gtfs(self, table: str) -> DataFrame:
        """Read one GTFS table, such as ``"stop_times"``, for all feeds."""
        return self._declared(f"gtfs_{table}", optional=table not in REQUIRED_TABLES)

    @cached_property
    def feeds(self) -> DataFrame:
        """One row per feed download."""
        return self._declared("feeds")

    @cached_property
    def timetable(self) -> Timetable:
        """Feed downloads and their GTFS tables."""
        return Timetable(
            feeds=self.feeds, **{table: self.gtfs(table) for table in GTFS_COLUMNS}
        )

    @cached_property
    def flights(self) -> DataFrame:
        """Observed flights, with their source schema."""
        return self._as_published("flights")

    @cached_property
    def airports(self) -> DataFrame:
        """The raw airport list, with its source schema."""
        return self._as_published("airports")

    @cached_property
    def country_list(self) -> DataFrame:
        """Country names and membership statuses."""
        countries = (
            self._as_published("country_ref")
            if self.has("country_ref")
            else empty_dataframe(self.spark, "cntr_id string")
        )
        return conform_to_layout(countries, COUNTRY_LIST_LAYOUT, required=["cntr_id"])

    @cached_property
    def catalog(self) -> DataFrame:
        """The public catalog of available feeds; ``row_no`` gives the source row order."""
        if not self.has("feed_catalog"):
            return conform_to_layout(
                empty_dataframe(self.spark, "row_no bigint"), CATALOG_LAYOUT
            )
        raw_catalog = self._as_published("feed_catalog")
        if "row_no" not in raw_catalog.columns:
            raw_catalog = raw_catalog.withColumn(
                "row_no", F.monotonically_increasing_id()
            )
        return conform_to_layout(raw_catalog, CATALOG_LAYOUT)

    def files(self, kind: str) -> DataFrame:
        """Return source files of one kind: ``input``, ``input_list``, ``ignore_list`` or ``night_operators``."""
        return with_size_bytes(
            self._declared("source_files", optional=True).filter(F.col("kind") == kind)
        ).drop("kind")

    @cached_property
    def deliveries(self) -> DataFrame:
        """One row per file delivery to the shared folder tree."""
        return with_size_bytes(self._declared("delivered_files", optional=True))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a Parquet file stream with its declared schema.

        Unless ``files_per_batch`` is set, stop times are processed in micro-batches sized by shuffle partition count.
        """
        reader = self.spark.readStream.schema(_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        elif name == "gtfs_stop_times":
            n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            reader = reader.option(
                "maxBytesPerTrigger", n_partitions * _STOP_TIME_BYTES_PER_PARTITION
            )
        table = self.folder / f"{name}.parquet"
        # The file source requires a directory or glob, so address a single file with a glob that matches only it.
        return reader.parquet(
            re.sub(r"(.)\Z", r"[\1]", table.path) if table.is_file() else table.path
        )
