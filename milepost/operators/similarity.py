"""Similarity search over sets of any size, using fixed-size MinHash sketches and locality-sensitive hashing (LSH)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import lookup_join
from milepost.operators.lineage import scratch_table

# With 170 bands of 6 bins, the false negative rate at similarity 0.7 is below one in a billion.
_NUM_BANDS = 170
# With two samples per bin, the standard error of an estimate is about 0.011 at most.
_NUM_BINS = 6 * _NUM_BANDS
_DENSIFICATION_ATTEMPTS = 16


def _build_sketches(members: DataFrame) -> DataFrame:
    """Sketch each set as the min and max hash per bin (one-permutation hashing; Li, Owen and Zhang, 2012).

    The input needs no deduplication, and a task shuffles at most one row per set and bin. Keeping both extremes
    makes the sketch of a small set lossless, and its estimates exact.
    """
    bins = members.groupBy("set_id", F.pmod("hash", F.lit(_NUM_BINS)).alias("bin")).agg(
        F.struct(F.min("hash").alias("low"), F.max("hash").alias("high")).alias(
            "extremes"
        )
    )
    return bins.groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("bin", "extremes"))).alias("sketch")
    )


def _find_candidate_pairs(distinct_sketches: DataFrame) -> DataFrame:
    """Find pairs of distinct sketches that match on at least one LSH band.

    Sketches are densified: each empty bin copies a non-empty one chosen by hashing its index (Shrivastava, 2017).
    Small sets therefore also have six values per band, and one shared element is not enough to make a candidate.
    """
    bin_ids = F.sequence(F.lit(0), F.lit(_NUM_BINS - 1))
    expanded_df = distinct_sketches.withColumn(
        "by_bin", F.map_from_arrays("sketch.bin", "sketch.extremes.low")
    ).withColumn(
        "lows", F.transform(bin_ids, lambda bin_id: F.try_element_at("by_bin", bin_id))
    )

    def densify_bin(bin_id: Column) -> Column:
        # A few probes find a non-empty bin in all but the smallest sets, where ranking all non-empty bins is cheap.
        probes = (
            F.get("lows", F.pmod(F.hash(bin_id, F.lit(attempt)), F.lit(_NUM_BINS)))
            for attempt in range(_DENSIFICATION_ATTEMPTS)
        )
        ranked_bins = F.transform_values(
            "by_bin",
            lambda other, low: F.struct(F.xxhash64(bin_id, other), low.alias("low")),
        )
        return F.coalesce(
            F.get("lows", bin_id), *probes, F.array_min(F.map_values(ranked_bins)).low
        )

    def hash_band(band: Column) -> Column:
        return F.xxhash64(
            F.transform(
                F.sequence(band, F.lit(_NUM_BINS - 1), F.lit(_NUM_BANDS)), densify_bin
            )
        )

    signatures = F.transform(F.sequence(F.lit(0), F.lit(_NUM_BANDS - 1)), hash_band)
    bands = scratch_table(
        expanded_df.select("shape", F.posexplode(signatures).alias("band", "signature"))
    )
    pairs = lookup_join(
        bands,
        bands.withColumnRenamed("shape", "other_shape"),
        ["band", "signature"],
        "inner",
    )
    return pairs.filter("shape < other_shape").select("shape", "other_shape").distinct()


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Find pairs ``set_a < set_b`` whose estimated Jaccard ``similarity`` is at least ``threshold``.

    ``members`` has a ``set_id`` and a 64-bit ``hash`` per element. Pairs with similarity 0.7 or higher are almost
    always found. Identical sketches are deduplicated before the search, and their sets have similarity 1.
    """
    sketches = scratch_table(
        _build_sketches(members).withColumn("shape", F.xxhash64("sketch"))
    )
    distinct_sketches = sketches.select("shape", "sketch").dropDuplicates(["shape"])
    pairs = lookup_join(
        _find_candidate_pairs(distinct_sketches), distinct_sketches, ["shape"], "inner"
    )
    pairs = lookup_join(
        pairs,
        distinct_sketches.toDF("other_shape", "other_sketch"),
        ["other_shape"],
        "inner",
    )
    # A bin's overall min and max are samples of the union. Each is in the intersection if both sketches agree on it.
    bin_counts_sql = """map_values(map_zip_with(map_from_entries(sketch), map_from_entries(other_sketch), (bin, a, b) ->
        IF(least(a.low, b.low) = greatest(a.high, b.high),
           named_struct('samples', 1, 'shared', int(a.low <=> b.low)),
           named_struct('samples', 2, 'shared', int(a.low <=> b.low) + int(a.high <=> b.high)))))"""
    shared_sql, samples_sql = (
        f"aggregate(bins.{name}, 0, (total, count) -> total + count)"
        for name in ("shared", "samples")
    )
    similar_pairs = (
        pairs.selectExpr("shape", "other_shape", f"{bin_counts_sql} AS bins")
        .selectExpr(
            "shape", "other_shape", f"{shared_sql} / {samples_sql} AS similarity"
        )
        .filter(F.col("similarity") >= threshold)
        .union(distinct_sketches.selectExpr("shape", "shape", "1D"))
    )
    set_ids = sketches.select("shape", "set_id")
    set_pairs = lookup_join(
        lookup_join(set_ids, similar_pairs, ["shape"], "inner"),
        set_ids.toDF("other_shape", "other_id"),
        ["other_shape"],
        "inner",
    )
    return set_pairs.filter("shape != other_shape OR set_id < other_id").selectExpr(
        "least(set_id, other_id) AS set_a",
        "greatest(set_id, other_id) AS set_b",
        "similarity",
    )
