"""Test sketch estimates against exact results, and models on held-out rows."""

import itertools
import math
import random
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from milepost.operators import similarity
from milepost.operators.learning import cross_fit
from milepost.plans import profiles
from milepost.queries import analyses, timetables, transport
from milepost.sources.gtfs import gtfs_schema
from milepost.sources.tables import Tables
from tests.support import make_feed, make_df, sorted_rows, run_sql, write_tables


def assert_mirrors_match(actual, stop_times):
    rows_by_feed = defaultdict(set)
    for feed_id, *stop_time in sorted_rows(
        stop_times, "feed_id", "trip_id", "stop_id", "stop_sequence", "departure_time"
    ):
        rows_by_feed[feed_id].add(tuple(stop_time))
    pairs = sorted_rows(actual)
    estimates = {(a, b): estimate for a, b, estimate in pairs}
    assert estimates and len(estimates) == len(pairs)
    for a, b in itertools.combinations(sorted(rows_by_feed), 2):
        jaccard = len(rows_by_feed[a] & rows_by_feed[b]) / len(
            rows_by_feed[a] | rows_by_feed[b]
        )
        if (a, b) in estimates:
            assert jaccard >= 0.4 and estimates[a, b] == pytest.approx(
                jaccard, abs=0 if jaccard == 1 else 0.05
            )
        else:
            assert jaccard < 0.7


def test_finds_mirrors_across_feed_sizes_with_duplicate_rows(spark):
    rng = random.Random(9)
    rows = []
    feed_ids = itertools.count()
    for group_id, size in enumerate([1, 4, 7, 10, 40, 600, 6000]):
        for fraction in (1, 1, 0.9, 0.72, 0.5, 0.2):
            feed_id, sampled = next(feed_ids), rng.sample(
                range(size), math.ceil(fraction * size)
            )
            rows += [
                (feed_id, f"T{group_id}", None, str(seq), str(feed_id), None)
                for seq in sampled + sampled[:2]
            ]
    rows += [(100, "x", None, None, None, None), (101, None, "x", None, None, None)]
    stop_times = make_df(spark, rows, gtfs_schema("stop_times"))
    assert_mirrors_match(profiles.find_mirror_feeds(stop_times), stop_times)


def test_small_sets_sharing_one_element_yield_few_candidate_pairs(spark):
    members = spark.range(5 * 2000).selectExpr(
        "id DIV 5 AS set_id", "xxhash64(IF(id % 5 = 0, 0, id)) AS hash"
    )
    assert (
        similarity.find_similar_sets(members, threshold=0).count()
        < 2000 * 1999 / 2 / 100
    )


def test_finds_mirrors_in_sample_feeds(spark, sample_dir):
    assert_mirrors_match(
        timetables.mirror_feeds_approx(spark, sample_dir),
        Tables(spark, sample_dir).gtfs("stop_times"),
    )


@pytest.mark.parametrize("data", ["sample_dir", "dirty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    select_list = "feed_id, count(*), count(DISTINCT trip_id), count(DISTINCT stop_id)"
    exact_counts = sorted_rows(
        run_sql(data_dir, f"SELECT {select_list} FROM gtfs_stop_times GROUP BY 1")
    )
    for estimate, exact in zip(
        sorted_rows(timetables.feed_cardinalities_approx(spark, data_dir)),
        exact_counts,
        strict=True,
    ):
        assert estimate[:2] == exact[:2] and estimate[2:] == pytest.approx(
            exact[2:], rel=0.02
        )


def test_approx_distinct_counts_for_all_null_and_high_cardinality_columns(spark):
    stop_times = spark.range(300_000).selectExpr(
        "1L AS feed_id", "string(id) AS trip_id", "string(NULL) AS stop_id"
    )
    assert sorted_rows(profiles.estimate_feed_cardinalities(stop_times)) == [
        (1, 300_000, pytest.approx(300_000, rel=0.03), 0)
    ]


def test_distance_quantiles_are_within_rank_error(spark, sample_dir):
    distances = defaultdict(list)
    for mode, is_night, distance in sorted_rows(
        transport.transport_trips(spark, sample_dir),
        "transport_type",
        "is_night",
        "distance_km",
    ):
        distances[mode, is_night].append(distance)
    quantiles = sorted_rows(analyses.distance_quantiles_approx(spark, sample_dir))
    assert len(quantiles) == 4 * len(distances)
    for mode, is_night, percentile, trip_count, estimate in quantiles:
        group = distances[mode, is_night]
        assert trip_count == len(group) and estimate in group
        assert (
            sum(distance < estimate for distance in group)
            <= (percentile + 1) / 100 * trip_count + 1
        )
        assert (
            sum(distance <= estimate for distance in group)
            >= (percentile - 1) / 100 * trip_count - 1
        )


def test_cross_fit_scores_each_row_once_without_group_leakage(spark):
    def fit_predict(train_df, holdout_df):
        assert (
            train_df.filter("label IS NULL").isEmpty()
            and train_df.join(holdout_df, "family").isEmpty()
        )
        return holdout_df.withColumn("seen", F.lit(train_df.count()))

    df = spark.range(300).selectExpr(
        "id", "id % 30 AS family", "IF(id < 200, 1, NULL) AS label"
    )
    scored = sorted_rows(cross_fit(df, "family", "label", fit_predict), "id", "seen")
    assert [row_id for row_id, _ in scored] == list(range(300)) and all(
        50 < train_size < 200 for _, train_size in scored
    )


def test_route_mode_model_has_high_recall_per_class(spark, sample_dir):
    scored = sorted_rows(
        analyses.route_mode_model(spark, sample_dir),
        "is_train",
        "p_train",
        "predicted_train",
    )
    assert (
        len(scored)
        == run_sql(
            sample_dir,
            "SELECT DISTINCT feed_id, route_id FROM gtfs_routes WHERE route_id IS NOT NULL",
        ).num_rows
    )
    assert all(
        0 <= p_train <= 1 and predicted == (p_train >= 0.5)
        for _, p_train, predicted in scored
    )
    for label in (True, False):
        assert (
            mean(
                predicted == label
                for is_train, _, predicted in scored
                if is_train == label
            )
            >= 0.9
        )


def test_most_trip_duration_predictions_are_within_tolerance(spark, sample_dir):
    trips = sorted_rows(
        analyses.trip_duration_model(spark, sample_dir), "minutes", "predicted_minutes"
    )
    assert all(0 < predicted < math.inf for _, predicted in trips)
    assert (
        mean(
            abs(predicted - minutes) <= minutes / 4
            for minutes, predicted in trips
            if minutes
        )
        >= 0.65
    )


def test_models_handle_insufficient_or_dirty_training_data(spark, tmp_path, dirty_dir):
    for data_dir in (
        write_tables(tmp_path, make_feed(1, {"T": "Alder Birch"})),
        dirty_dir,
    ):
        probabilities = sorted_rows(
            analyses.route_mode_model(spark, data_dir), "p_train"
        )
        durations = sorted_rows(
            analyses.trip_duration_model(spark, data_dir), "predicted_minutes"
        )
        assert probabilities and all(0 <= p_train <= 1 for (p_train,) in probabilities)
        assert durations and all(0 < minutes < math.inf for (minutes,) in durations)
