"""List, split and read files represented as DataFrame rows.

Each row has ``file_id``, ``path``, ``modified_at``, ``size_bytes``, and either inline ``content`` or a ``uri``.
An optional ``country`` column gives the country in which the file's trips run.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.operators.joins import bloom_lookup_join
from milepost.operators.lineage import create_scratch_folder, scratch_table
from milepost.sources import byte_tasks, unpack_tasks
from milepost.sources.columns import Layout
from milepost.sources.unpack_tasks import CSV, PARQUET, FormatSpec


def list_files(spark: SparkSession, *paths: str, pattern: str = "*") -> DataFrame:
    """Recursively list the files at or under ``paths`` whose names match the glob ``pattern``.

    No content is read here. Tasks stream files through ``pyarrow.fs`` on demand, so there is no size limit.
    ``file_id`` is a hash of the path and is stable across runs.
    """
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(list(paths))
    )
    return files.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        F.col("modificationTime").alias("modified_at"),
        F.col("_metadata.file_path").alias("uri"),
        F.col("length").alias("size_bytes"),
    )


def declared_country(files: DataFrame) -> Column:
    """Return the ``country`` column, or a null literal if ``files`` has no such column."""
    return (
        F.col("country")
        if "country" in files.columns
        else F.lit(None).cast("string").alias("country")
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file for each path by ``modified_at``, breaking ties by highest ``file_id``.

    Only the content of potentially superseded files is shuffled.
    """
    latest_ids = files.groupBy("path").agg(
        F.max_by("file_id", F.struct("modified_at", "file_id")).alias("file_id")
    )
    superseded_ids = scratch_table(
        files.select("file_id").join(latest_ids, "file_id", "left_anti")
    )
    return bloom_lookup_join(files, superseded_ids, ["file_id"], "left_anti")


def read_text_lines(files: DataFrame) -> DataFrame:
    """Split inline ``content`` into trimmed lines, returning ``file_id``, ``line_no`` and ``line``."""
    text = F.regexp_replace(
        F.make_valid_utf8(F.col("content").cast("string")), r"^\uFEFF", ""
    )
    lines = files.select(
        "file_id", F.posexplode(F.split(text, r"\r?\n")).alias("line_no", "line")
    )
    return lines.withColumn("line", F.trim("line"))


def _get_max_partition_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _repartition_by_size(files: DataFrame, n_bytes: Column) -> DataFrame:
    """Repartition by the total size of the referenced files. By default, Spark only sees the size of their rows."""
    spark = files.sparkSession
    files = scratch_table(files)
    total_bytes, n_files = files.agg(F.sum(n_bytes), F.count("*")).first()
    n_partitions = max(
        (total_bytes or 0) // _get_max_partition_bytes(spark) + 1,
        spark.sparkContext.defaultParallelism,
    )
    return files.repartition(max(min(n_partitions, n_files), 1))


def _align_to_record_starts(blocks: DataFrame, block_bytes: int) -> DataFrame:
    """Align each CSV block's ``start`` to the next line boundary, dropping offsets inside a quoted field.

    Whether a block starts inside quotes depends on all preceding text. Each block reports its end state for both
    cases, so it either resets, toggles or preserves the quote state. Running counts then resolve the actual states.
    """
    states = _repartition_by_size(blocks, F.lit(block_bytes)).mapInArrow(
        partial(byte_tasks.quote_states, block_bytes),
        "uri string, start bigint, from_outside boolean, from_inside boolean",
    )
    file_window = Window.partitionBy("uri").orderBy("start")
    since_reset_window = Window.partitionBy("uri", "n_fixed").orderBy("start")
    return (
        states.withColumn(
            "n_fixed",
            F.count_if(F.col("from_outside") == F.col("from_inside")).over(file_window),
        )
        .withColumn(
            "ends_inside", F.count_if("from_outside").over(since_reset_window) % 2 == 1
        )
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .where("NOT starts_inside")
        .select("uri", "start")
    )


def split_files(files: DataFrame, file_format: str) -> DataFrame:
    """Split URI-backed CSV or Parquet files into ``start`` to ``end`` byte ranges for parallel reads."""
    if "uri" not in files.columns:
        return files
    split_bytes = _get_max_partition_bytes(files.sparkSession)
    start_offset = F.explode(
        F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(split_bytes))
    ).alias("start")
    offsets = (
        files.where(F.col("size_bytes") > split_bytes)
        .select("uri", start_offset)
        .distinct()
    )
    if file_format == CSV:
        offsets = _align_to_record_starts(offsets, split_bytes)
    splits = offsets.withColumn(
        "end", F.lead("start").over(Window.partitionBy("uri").orderBy("start"))
    )
    return files.join(splits, "uri", "left").withColumns(
        {"start": F.coalesce("start", F.lit(0)), "end": F.coalesce("end", "size_bytes")}
    )


def _read_chunks(
    files: DataFrame,
    format_spec: FormatSpec,
    selected_names: Collection[str],
    emit_formats: Collection[str],
) -> DataFrame:
    source_columns = [
        name for name in ("content", "uri", "start", "end") if name in files.columns
    ]
    files = files.select("file_id", "path", "size_bytes", *source_columns)
    if "uri" in source_columns:
        files = _repartition_by_size(
            files,
            (
                F.col("end") - F.col("start")
                if "start" in source_columns
                else F.col("size_bytes")
            ),
        )
    read_partition = partial(
        unpack_tasks.chunks, format_spec, selected_names, emit_formats
    )
    return files.mapInArrow(
        read_partition, from_arrow_schema(unpack_tasks.CHUNKS_SCHEMA)
    )


def _with_read_results(files: DataFrame, read_results: DataFrame) -> DataFrame:
    """Join read outcomes to file metadata. Sizes come from the tasks to avoid rescanning file content."""
    members = F.when(F.bool_and(F.col("members").isNotNull()), F.max("members")).alias(
        "members"
    )
    outcomes = (
        read_results.where("outcome IS NOT NULL")
        .select("file_id", "outcome.*")
        .groupBy("file_id")
        .agg(*(F.max(name).alias(name) for name in ("size_bytes", "packing")), members)
    )
    return files.drop("content", "uri", "size_bytes").join(outcomes, "file_id")


def describe_files(
    files: DataFrame, format_spec: FormatSpec, selected_names: Collection[str] = ()
) -> DataFrame:
    """Replace each file's content with its format (``packing``) and selected ``members`` (null if unreadable).

    Each member has a size, header and record count. A CSV or Parquet file is one member; only its header is read.
    """
    return _with_read_results(
        files, _read_chunks(files, format_spec, selected_names, ())
    )


def _explode_records(
    chunks: DataFrame, layout: Layout, column_defaults: Mapping[str, str]
) -> DataFrame:
    """Explode chunks into one row per record, with the columns of ``layout``. Headers are resolved once per chunk."""

    def find_position(names: Collection[str]) -> Column:
        positions = F.array(*(F.array_position("header", name) for name in names))
        return F.get(F.array_remove(positions, 0), 0).cast("int")

    def extract_field(column: str) -> Column:
        value = F.try_element_at("record", column)
        return (
            F.when(value != "", value)
            .when(F.isnull(column), F.lit(column_defaults.get(column)))
            .alias(column)
        )

    metadata_columns = ("file_id", "member", "outcome")
    indexed_chunks = chunks.withColumns(
        {column: find_position(names) for column, names in layout.items()}
    )
    records = indexed_chunks.select(
        *metadata_columns, *layout, F.explode_outer("records").alias("record")
    )
    return records.select(*metadata_columns, *map(extract_field, layout))


def read_csv_records(files: DataFrame, layout: Layout) -> DataFrame:
    """Read CSV records into ``layout``, regardless of column order. Header names must match exactly."""
    chunks = _read_chunks(split_files(files, CSV), CSV, (), [CSV]).where(
        "outcome IS NULL"
    )
    return _explode_records(chunks, layout, {}).select("file_id", *layout)


@dataclass(frozen=True)
class ReadSpec:
    """Reader configuration: the format or detector (``packing``), formats to extract (``kinds``) and output layout.

    ``header`` transforms a member's column names before matching; the member is skipped if it returns null.
    Empty and missing fields become null. A missing column takes its default from ``absent``, or null if it has none.
    """

    packing: FormatSpec
    kinds: tuple[str, ...]
    layout: Layout
    header: Callable[[Column], Column]
    wanted: Collection[str] = ()
    absent: Mapping[str, str] | None = None

    def read(self, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the records of readable files, and metadata for all files as in ``describe_files``.

        Records include ``file_id`` and ``member``. Each file is read once and staged as Parquet in the shared scratch
        folder. Unlike an archive, Parquet is splittable, so downstream stages can parallelize even one huge member.
        """
        spark = files.sparkSession
        splits = (
            split_files(files, *self.kinds)
            if self.kinds in ((CSV,), (PARQUET,))
            else files
        )
        chunks = _read_chunks(splits, self.packing, self.wanted, self.kinds)
        chunks = chunks.withColumn("header", self.header(F.col("header")))
        rows = _explode_records(
            chunks.where("header IS NOT NULL OR outcome IS NOT NULL"),
            self.layout,
            self.absent or {},
        )
        partition_value = (
            F.when(F.col("outcome").isNotNull(), "outcomes")
            .when(F.col("member").isin(*self.wanted), F.col("member"))
            .otherwise("records")
        )
        rows = rows.withColumn("member", partition_value)
        path = f"{create_scratch_folder(spark, 'unpacked')}/records"
        rows.write.partitionBy("member").parquet(path)

        staged = spark.read.schema(rows.schema).parquet(path)
        outcomes = staged.where("member = 'outcomes'")
        records = staged.where("member != 'outcomes'").drop("outcome")
        corrupt_file_ids = outcomes.where("outcome.spoilt").select("file_id")
        if not corrupt_file_ids.isEmpty():
            records = bloom_lookup_join(
                records, corrupt_file_ids, ["file_id"], "left_anti"
            )
        return records, _with_read_results(files, outcomes)
