"""Lookup joins and helpers for the departure and arrival endpoints of trip rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENDPOINTS = ("departure", "arrival")

_SALT_COLUMN = "_salt"
_SAMPLE_FRACTION = 0.005
_MIN_HOT_KEY_ROWS = 10_000
# Maximum Bloom filter size in 64-bit words; gives a 1% false positive rate at five million keys.
_BLOOM_WORDS = 1 << 20


def endpoint_columns(*fields: str) -> list[str]:
    """Return the departure column names for ``fields``, followed by the arrival column names."""
    return [f"{endpoint}_{field}" for endpoint in ENDPOINTS for field in fields]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table on shared join ``keys`` that may be heavily skewed in ``df``.

    Adaptive query execution (AQE) splits a hot key only if the join itself shuffles both sides, and a table just
    grouped by the same keys would skip that shuffle. Also joining on a hash of the keys forces the shuffle. The
    hash is not stored as a column because its random bytes would increase the shuffle size. There is no broadcast
    hint: Spark broadcasts the lookup table automatically if it is small enough.

    ``how`` is ``inner`` or one of the left join types. The join keys come first in the result.
    """
    left_keys, right_keys = (
        [f"_{side}_{name}" for name in keys] for side in ("own", "listed")
    )
    df = df.withColumnsRenamed(dict(zip(keys, left_keys)))
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(keys, right_keys)))
    conditions = [
        F.xxhash64(*left_keys) == F.xxhash64(*right_keys),
        *(F.col(a) == F.col(b) for a, b in zip(left_keys, right_keys)),
    ]
    joined = df.join(lookup_df, conditions, how)
    return joined.select(
        *(F.col(name).alias(key) for name, key in zip(left_keys, keys)), "*"
    ).drop(*left_keys, *right_keys)


def _probe_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``_maybe``, which is false only if the row's keys are absent from ``lookup_df``. Key types must match."""
    key_hash = F.xxhash64(*keys)
    word = key_hash.bitwiseAND(_BLOOM_WORDS - 1).alias("_word")
    # Shift amounts are taken modulo 64, so this selects three bits using different parts of the hash.
    shifts = (
        F.shiftrightunsigned(key_hash, offset).cast("int") for offset in (40, 48, 56)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), shift) for shift in shifts),
    )
    bloom = lookup_df.groupBy(word).agg(F.bit_or(mask).alias("_bits"))
    probed = df.select("*", word).join(F.broadcast(bloom), "_word", "left")
    return probed.withColumn(
        "_maybe", F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_word", "_bits")


def maybe_matching(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose ``keys`` are in ``lookup_df``, plus some false positives, without shuffling ``df``.

    The keys are broadcast as a bounded-size Bloom filter, so the false positive rate grows with the key count.
    """
    return _probe_bloom_filter(df, lookup_df, keys).filter("_maybe").drop("_maybe")


def bloom_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``lookup_join`` that shuffles only the rows that pass a Bloom filter.

    Intended for wide rows with a low match rate. Both sides are read twice, so they should be materialized.
    """
    probed = _probe_bloom_filter(df, lookup_df, keys)
    joined = lookup_join(probed.filter("_maybe"), lookup_df, keys, how)
    if how in ("left", "left_anti"):
        joined = joined.unionByName(
            probed.filter("NOT _maybe"), allowMissingColumns=True
        )
    return joined.drop("_maybe")


def _find_hot_keys(
    df: DataFrame, key_sets: Sequence[Sequence[str]], n_partitions: int
) -> list[list[int]]:
    """For each key set, return the hashes of keys larger than an average partition, estimated from one sample."""
    hashes = F.posexplode(F.array(*(F.xxhash64(*keys) for keys in key_sets))).alias(
        "key_set", "hash"
    )
    sample = df.sample(_SAMPLE_FRACTION, seed=0).select(hashes)
    counts = sample.rollup(F.struct("key_set", "hash").alias("key")).count()
    frequent = counts.filter(F.col("count") >= _MIN_HOT_KEY_ROWS * _SAMPLE_FRACTION)
    top_counts = dict(
        frequent.orderBy(F.desc("count")).take(len(key_sets) * n_partitions + 1)
    )
    sample_size = top_counts.pop(None, 0) / len(key_sets)
    hot_keys = [
        key for key, count in top_counts.items() if count * n_partitions > sample_size
    ]
    return [
        [key.hash for key in hot_keys if key.key_set == index]
        for index in range(len(key_sets))
    ]


def apply_salted_joins(
    df: DataFrame, source: DataFrame, *lookups: tuple[DataFrame, Sequence[str], str]
) -> DataFrame:
    """Apply each ``(lookup_df, keys, how)`` as a ``lookup_join``, salting hot keys across all partitions.

    AQE detects skew by compressed size, so it can miss millions of narrow rows. Hot keys are detected in a single
    scan of ``source``, a cheap proxy for ``df``. Only the lookup rows for those keys are replicated.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for join_spec, hot_keys in zip(
        lookups, _find_hot_keys(source, [keys for _, keys, _ in lookups], n_partitions)
    ):
        df = _salted_join(df, *join_spec, hot_keys, n_partitions)
    return df


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: list[int],
    n_partitions: int,
) -> DataFrame:
    if not hot_keys:
        return lookup_join(df, lookup_df, keys, how)
    is_hot = F.xxhash64(*keys).isin(hot_keys)
    # Salt by input partition id, which unlike a random number is stable across task retries.
    salted = df.withColumn(
        _SALT_COLUMN, F.when(is_hot, F.spark_partition_id() % n_partitions).otherwise(0)
    )
    replicated = lookup_df.withColumn(
        _SALT_COLUMN,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, n_partitions - 1).otherwise(0))),
    )
    return lookup_join(salted, replicated, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def join_endpoints(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    shared_keys: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Join both endpoints to ``lookup_df``, adding its columns as ``departure_*`` and ``arrival_*``.

    In ``df``, ``keys`` appear once per endpoint with these prefixes, while ``shared_keys`` are unprefixed.
    """
    for endpoint in ENDPOINTS:
        prefixed = lookup_df.toDF(
            *(
                name if name in shared_keys else f"{endpoint}_{name}"
                for name in lookup_df.columns
            )
        )
        df = lookup_join(
            df, prefixed, [*shared_keys, *(f"{endpoint}_{key}" for key in keys)], how
        )
    return df


def explode_endpoints(
    df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode to one row per endpoint in a single pass, with ``keep``, ``is_departure`` and the endpoint's fields."""
    endpoint_structs = [
        F.struct(
            F.lit(endpoint == ENDPOINTS[0]).alias("is_departure"),
            *(F.col(f"{endpoint}_{name}").alias(name) for name in fields),
        )
        for endpoint in ENDPOINTS
    ]
    return df.select(*keep, F.inline(F.array(*endpoint_structs)))
