"""Shared helpers for document operators: text selection, stepwise execution and document filtering."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.operators.joins import bloom_lookup_join
from milepost.operators.lineage import scratch_scope, scratch_table

# Keep batches small: the JVM and its Python worker hold several off-heap copies of each one.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Each step materializes its output, after which its shuffle files only waste disk space.
_STEP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **_SMALL_BATCH_CONF,
}


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, the full sanitized ``text`` and ``extra_columns``, to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitized_text().alias("text"),
        *extra_columns
    )


def row_hash() -> Column:
    """Hash the id and text together, to distinguish documents even when their ids are null or duplicated."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), sanitized_text())


def row_key() -> Column:
    """Return a null-safe join key that matches only rows with the same id and text."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), row_hash().alias("hash")
    )


def estimate_bucket_count(df: DataFrame, column: str, bytes_per_bucket: int) -> int:
    """Estimate the number of buckets needed to hold at most about ``bytes_per_bucket`` of ``column`` each.

    The result is at least the number of shuffle partitions, so that no core is left idle.
    """
    n_bytes = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(
        -(-n_bytes // bytes_per_bucket),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager within which actions send small Arrow batches to Python workers."""
    return _override_conf(spark, _SMALL_BATCH_CONF)


@contextmanager
def in_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` with small Arrow batches and shuffle file cleanup after each step."""
    with _override_conf(spark, _STEP_CONF), scratch_scope() as persist_result:
        yield persist_result


class _CloudpickleWrapper:
    """Serializes a value with cloudpickle so that its code is included. Unlike tasks, broadcasts use plain pickle."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, so that it is loaded once per worker instead of once per task."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def _filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("document"))
    return bloom_lookup_join(
        keyed_docs, scratch_table(keys.toDF("key")), ["key"], how
    ).select("document.*")


def only(docs: DataFrame, key: Column, included_keys: DataFrame) -> DataFrame:
    """Keep documents whose ``key`` is in the single-column ``included_keys``, preserving all their columns."""
    return _filter_by_keys(docs, key, included_keys, "left_semi")


def exclude_by_keys(
    docs: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Keep documents whose ``key`` is not in the single-column ``excluded_keys``, preserving all their columns."""
    return _filter_by_keys(docs, key, excluded_keys, "left_anti")


def merge_spans(spans: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Merge each document's overlapping or adjacent ``[start, end)`` spans.

    Returns ``key`` and ``spans``, a sorted array with the ``start``, ``end`` and ``aggregates`` of each merged span.
    """
    window = Window.partitionBy(key).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        spans.withColumn("opens", F.col("start") > previous_max_end)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(key, "run")
        .agg(
            F.struct(
                F.min("start").alias("start"), F.max("end").alias("end"), *aggregates
            ).alias("span")
        )
    )
    return merged_spans.groupBy(key).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
