"""Test near-duplicate embedding clustering against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from milepost.llm import embeddings
from milepost.llm.kernels.quantisation import (
    fit_quantiser,
    learn_rotation,
    normalize_rows,
)
from tests.llm.samples import CONFLICTING_COLUMNS, collect_by_id, expected_clusters


def table(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    return vectors.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "values"]}
    )


def add_near_duplicates(points, rng, min_cosine, max_cosine):
    cosines = rng.uniform(min_cosine, max_cosine, (len(points), 1))
    noise = rng.standard_normal(points.shape)
    noise = normalize_rows(noise - points * (noise * points).sum(axis=1, keepdims=True))
    return np.vstack([points, cosines * points + np.sqrt(1 - cosines**2) * noise])


def brute_force_clusters(vectors):
    unit_vectors = normalize_rows(vectors)
    return expected_clusters(
        range(len(unit_vectors)),
        np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)).tolist(),
    )


@pytest.mark.parametrize(("length", "shift"), [(64, 0.0), (200, 1.0)])
def test_high_recall_and_no_false_positives_near_threshold(spark, length, shift):
    rng = np.random.default_rng(1)
    points = normalize_rows(rng.standard_normal((1200, length)) + shift)
    vectors = (
        add_near_duplicates(points, rng, 0.945, 0.96) * rng.uniform(0.1, 9, (2400, 1))
    ).astype(np.float32)
    actual = collect_by_id(
        embeddings.cluster_by_similarity(
            table(spark, list(enumerate(vectors.tolist()))), sample_size=1000
        )
    )
    expected = brute_force_clusters(vectors)
    assert all(
        actual[vec_id].n_links <= n_links for vec_id, (_, n_links) in expected.items()
    )
    assert sum(row.n_links for row in actual.values()) >= 0.95 * sum(
        n_links for _, n_links in expected.values()
    )


def test_dense_cluster_split_into_blocks_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(32)
    cluster = centre + 0.02 * rng.standard_normal((150, 32))
    vectors = np.vstack(
        [rng.standard_normal((300, 32)), cluster, cluster[:5], [centre] * 40]
    ).astype(np.float32)
    actual = collect_by_id(
        embeddings.cluster_by_similarity(
            table(spark, list(enumerate(vectors.tolist()))), block_items=32
        )
    )
    assert {
        vec_id: (row.component_id, row.n_links) for vec_id, row in actual.items()
    } == brute_force_clusters(vectors)


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [2.0, 4.1]),
        (22, [1.0, 2.0, 0.0]),
        (None, [1.0, 2.0]),
    ]
    actual = collect_by_id(
        embeddings.cluster_by_similarity(
            table(spark, [*enumerate(invalid_vectors), *valid_rows])
        )
    )
    singletons = {
        vec_id: (vec_id, 0, vec_id, True)
        for vec_id in [*range(len(invalid_vectors)), 22]
    }
    assert actual == {**singletons, 20: (20, 1, 20, True), 21: (21, 1, 20, False)}


def test_empty_table(spark):
    assert embeddings.cluster_by_similarity(table(spark, [])).collect() == []


def test_learn_rotation_recovers_rotated_hypercube():
    rng = np.random.default_rng(3)
    true_rotation, _ = np.linalg.qr(rng.standard_normal((4, 4)))
    points = rng.choice([-1.0, 1.0], (2000, 4)) @ true_rotation
    losses = [
        np.mean((np.abs(points @ learn_rotation(points, rng)) - 1) ** 2)
        for _ in range(20)
    ]
    assert min(losses) < 1e-9 and np.median(losses) < np.mean((np.abs(points) - 1) ** 2)


def test_bits_are_balanced_on_uncentred_anisotropic_vectors():
    sample = normalize_rows(
        np.random.default_rng(4).standard_normal((2000, 48)) * np.linspace(0.1, 2, 48)
        + 1
    )
    quantiser = fit_quantiser(sample, 10, 0.95, 0.98)
    _, codes = quantiser.encode(pa.array(sample.tolist()))
    assert (
        np.abs((codes[:, :, None] >> np.arange(10) & 1).mean(axis=0) - 0.5).max() < 0.06
    )
