"""Conform inputs whose columns vary by publisher to a fixed layout."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Maps each target column to its candidate source headers, in priority order.
Layout = Mapping[str, Sequence[str]]


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def identity_layout(columns: Sequence[str]) -> Layout:
    """Return a layout that maps each column to its own name, with no aliases."""
    return {name: (name,) for name in columns}


def find_column(df: DataFrame, headers: Sequence[str]) -> int | None:
    """Return the column index of the first of ``headers`` found in ``df`` (case-insensitive), or None."""
    columns = [name.lower() for name in df.columns]
    return next(
        (
            columns.index(header.lower())
            for header in headers
            if header.lower() in columns
        ),
        None,
    )


def conform_to_layout(
    df: DataFrame, layout: Layout, required: Sequence[str] = (), pad: bool = True
) -> DataFrame:
    """Select the columns of ``layout``. Missing columns become null strings, or are omitted if ``pad`` is False."""
    positions = {name: find_column(df, headers) for name, headers in layout.items()}
    missing_columns = [name for name in required if positions[name] is None]
    if missing_columns:
        raise MissingColumnsError(
            f"no column for {', '.join(missing_columns)} among {df.columns}"
        )
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    return positional_df.selectExpr(
        *(
            f"{'CAST(NULL AS STRING)' if index is None else f'_{index}'} AS `{name}`"
            for name, index in positions.items()
            if pad or index is not None
        )
    )


def read_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a CSV file with a header row, loading all columns as strings.

    Spark can split a large file across tasks only if ``multiline`` is False.
    """
    return spark.read.csv(path, header=True, escape='"', multiLine=multiline)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
