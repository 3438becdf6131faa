"""Test Hilbert curve adjacency, shard invariants and file skipping."""

import random
import zlib
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from milepost.llm import queries, sharding
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents


def column_mapping(*names):
    return {name: F.col(name) for name in names}


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, n_axes, bits):
    cells = spark.createDataFrame(list(product(range(1 << bits), repeat=n_axes)))
    path = sorted(
        cells.select(
            sharding.hilbert_index([F.col(name) for name in cells.columns], bits), "*"
        ).collect()
    )
    assert [row[0] for row in path] == list(range(1 << n_axes * bits))
    assert {
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:]))
        for prev, curr in pairwise(path)
    } == {1}


@pytest.mark.parametrize("law", sharding.BALANCE_STRATEGIES)
def test_shard_invariants_hold_with_skew_and_edge_case_rows(spark, law):
    rng = random.Random(1)
    rows = [
        (doc_id, "é" * rng.randrange(200), rng.choice(["de", "en", None]), "s")
        for doc_id in range(200)
    ]
    rows += [
        *[(7, "same", "en", "hot")] * 120,
        *((None, text) for text in EDGE_CASE_TEXTS),
        (-1, "x" * 3000),
    ]
    docs = make_documents(spark, rows)
    actual = sharding.assign_shards(
        docs, column_mapping("lang", "source", "n_chars"), 8, law
    ).collect()

    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    assert Counter(row[:3] for row in actual) == Counter(
        (key, len(text) + 1, zlib.crc32(text)) for key, text in texts
    )
    actual.sort(key=lambda row: (row.shard, row.slot))
    assert [row.curve_index for row in actual] == sorted(
        row.curve_index for row in actual
    )
    shards = [[row for row in actual if row.shard == shard] for shard in range(8)]
    assert [row.slot for row in actual] == [
        slot for shard in shards for slot in range(len(shard))
    ]
    if law == "rows":
        assert max(map(len, shards)) - min(map(len, shards)) <= 1
    else:
        target_size = sum(row.size for row in actual) / 8
        assert all(
            abs(sum(row.size for row in shard) - target_size) <= 3001
            for shard in shards
        )


def test_files_can_be_skipped_by_every_dimension(spark, tmp_path):
    grid = product(range(32), repeat=2)
    docs = make_documents(
        spark,
        [
            (n, "x" * length, None, f"s{source:02}")
            for n, (source, length) in enumerate(grid)
        ],
    )
    assigned = sharding.assign_shards(
        docs, column_mapping("source", "n_chars"), 16, "rows"
    )
    sharding.write_shards(docs, assigned, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written.select("document.*").collect()) == sorted(docs.collect())
    for name, value in (("metadata.source", "s11"), ("metadata.n_chars", 20)):
        in_range = F.lit(value).between(F.min(name), F.max(name)).alias("may_hold")
        files = written.groupBy(F.col("_metadata.file_path")).agg(in_range).collect()
        assert sum(file.may_hold for file in files) <= len(files) / 3


def test_empty_table(spark):
    assert (
        sharding.assign_shards(
            make_documents(spark, []), column_mapping("lang"), 8
        ).collect()
        == []
    )


def test_query_on_sample_data(spark, sample_dir):
    sizes = dict(
        queries.hilbert_shards(spark, sample_dir).groupBy("shard").sum("size").collect()
    )
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.1 * min(
        sizes.values()
    )
