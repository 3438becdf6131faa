"""Atomic multi-table writes, so that readers never see a partial load."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.folders import Folder
from milepost.operators.joins import lookup_join
from milepost.operators.lineage import run_concurrently
from milepost.operators.selection import first_per_group
from milepost.sources.columns import empty_dataframe

Schema = StructType | str

LOAD_NO = "load_no"

_STARTED = "started"
_REPLACED = "replaced"
_APPENDED = "appended"


class TableStore:
    """A folder of tables updated atomically in numbered loads.

    Each load writes ``<table>/load_no=<n>`` and then a commit marker in ``_loads``. Until that marker exists,
    readers see the previous state, so an interrupted job is safe to rerun. Nothing is overwritten or deleted:
    loads before the latest replacement are no longer read and can be cleaned up by a retention policy.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self._format = file_format
        self._markers = self.folder / "_loads"

    def _history(self) -> list[tuple[int, str]]:
        markers = (name.partition(".") for name in self._markers.names())
        return sorted(
            (int(load_no), state) for load_no, _, state in markers if load_no.isdigit()
        )

    def loads(self) -> list[int]:
        """Return the numbers of the committed loads that make up the current state, oldest first."""
        active_loads: list[int] = []
        for load_no, state in self._history():
            if state == _REPLACED:
                active_loads = [load_no]
            elif state == _APPENDED:
                active_loads.append(load_no)
        return active_loads

    def path(self, table: str, load_no: int) -> str:
        """Return the partition path for the given table and load."""
        return f"{self.folder.path}/{table}/{LOAD_NO}={load_no}"

    def _load(
        self,
        state: str,
        steps: Sequence[Mapping[str, DataFrame]],
        partition_by: Mapping[str, str],
    ) -> int:
        load_no = 1 + max((number for number, _ in self._history()), default=0)
        self._markers.mark(f"{load_no}.{_STARTED}")

        def write_table(table: str, df: DataFrame) -> None:
            df.write.save(
                self.path(table, load_no),
                self._format,
                partitionBy=partition_by.get(table),
            )

        for tables in steps:
            run_concurrently(
                self.spark,
                *(partial(write_table, table, df) for table, df in tables.items()),
            )
        self._markers.mark(f"{load_no}.{state}")
        return load_no

    def replace(self, *steps: Mapping[str, DataFrame]) -> int:
        """Replace the store's entire contents with the given tables and return the load number.

        Steps run sequentially; tables within a step are written concurrently.
        """
        return self._load(_REPLACED, steps, {})

    def append(
        self,
        *steps: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
    ) -> int:
        """Append rows to every table in the store. ``partition_by`` maps a table name to its partition column."""
        return self._load(_APPENDED, steps, partition_by or {})

    def read_loads(
        self,
        table: str,
        schema: Schema | None = None,
        loads: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read a table from the given loads (the active loads by default), including the ``load_no`` column.

        Passing ``schema`` skips schema inference and returns an empty DataFrame if there are no loads.
        """
        paths = [
            self.path(table, load_no)
            for load_no in (self.loads() if loads is None else loads)
        ]
        if paths:
            return self.spark.read.load(
                paths, self._format, schema, basePath=f"{self.folder.path}/{table}"
            )
        if schema is None:
            raise FileNotFoundError(f"nothing has been loaded into {self.folder.path}")
        return empty_dataframe(self.spark, schema).withColumn(LOAD_NO, F.lit(0))

    def read(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read the current rows of a table."""
        return self.read_loads(table, schema).drop(LOAD_NO)

    def read_all(self, tables: Sequence[str]) -> dict[str, DataFrame]:
        """Read a consistent view of several tables, even if a load commits concurrently."""
        loads = self.loads()
        dfs = run_concurrently(
            self.spark,
            *(partial(self.read_loads, table, None, loads) for table in tables),
        )
        return {table: df.drop(LOAD_NO) for table, df in zip(tables, dfs)}


class KeyedTable:
    """A merge-on-read table: each upsert appends its rows, and reads return the latest row per key.

    The table is compacted once it reaches ``compact_after`` active loads, to keep reads fast.
    """

    _TABLE = "rows"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: Schema,
        compact_after: int = 50,
    ):
        self._store = TableStore(spark, folder)
        self._keys = keys
        self._schema = schema
        self._compact_after = compact_after

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the written rows."""
        if len(self._store.loads()) >= self._compact_after:
            self._store.replace({self._TABLE: self.read()})
        load_no = self._store.append({self._TABLE: df})
        return self._store.read_loads(self._TABLE, self._schema, [load_no]).drop(
            LOAD_NO
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key, optionally semi-joined to ``keys_df``, which must contain only key columns."""
        loads = self._store.loads()
        df = self._store.read_loads(self._TABLE, self._schema, loads)
        if keys_df is not None:
            df = lookup_join(df, keys_df, keys_df.columns, "left_semi")
        return (
            first_per_group(df, self._keys, [F.desc(LOAD_NO)]) if len(loads) > 1 else df
        ).drop(LOAD_NO)
