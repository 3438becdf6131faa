"""Tests for row numbering, pagination, selection, joins and constraint checks across many partitions."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from milepost.folders import Folder
from milepost.operators import lineage, numbering
from milepost.operators.constraints import TableSpec, check_constraints, build_rules
from milepost.operators.joins import (
    lookup_join,
    maybe_matching,
    apply_salted_joins,
    bloom_lookup_join,
)
from milepost.operators.lineage import (
    create_scratch_folder,
    scratch_scope,
    scratch_tables,
)
from milepost.operators.selection import first_per_group
from tests.support import LARGE_INPUT_CONF, configured, final_plan, make_df, sorted_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with configured(spark, LARGE_INPUT_CONF):
        yield


@pytest.mark.parametrize("size", [0, 1, 3, 5000])
def test_row_numbers_are_consecutive_and_ordered(spark, size):
    values = random.Random(1).sample(range(10**6), size)
    numbered = numbering.with_row_number(
        make_df(spark, zip(values), "v int").repartition(5), ["v"], "id", after=10
    )
    assert sorted_rows(numbered) == list(enumerate(sorted(values), 11))


def test_row_numbering_sorts_nulls_first_and_strings_by_code_point(spark):
    values = [None, "", "Z", "a", "～", "\U0001f686"]
    assert sorted_rows(
        numbering.with_row_number(
            make_df(spark, zip(values[::-1]), "v string"), ["v"], "id"
        )
    ) == list(enumerate(values, 1))


def test_running_total_of_a_group_that_spans_partitions(spark):
    groups = {"hot": range(3000), None: range(700), "small": range(3)}
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "k string, v int",
    )
    totals = numbering.with_running_total(
        df.repartition(4), ["k"], ["v"], F.col("v"), "total"
    )
    expected = {
        (key, *pair)
        for key, values in groups.items()
        for pair in zip(values, itertools.accumulate(values))
    }
    assert set(sorted_rows(totals)) == expected


@pytest.mark.parametrize(
    ("limit", "offset"),
    [(3, 0), (3, 4), (3, numbering.TOP_K_ROWS), (None, numbering.TOP_K_ROWS + 5)],
)
def test_paginate_handles_small_and_large_offsets(spark, limit, offset):
    size = numbering.TOP_K_ROWS + 10
    expected = [(value + 1, value) for value in range(size)[offset:][:limit]]
    assert (
        sorted_rows(
            numbering.paginate(spark.range(size).repartition(3), ["id"], limit, offset)
        )
        == expected
    )


def test_paginate_requires_positive_limit(spark):
    with pytest.raises(ValueError, match="positive limit"):
        numbering.paginate(spark.range(1), ["id"], 0)


def test_first_per_group_sorts_nulls_last_and_limits_before_shuffle(spark):
    df = make_df(
        spark,
        [(1, None), (1, "b"), (1, "a"), (None, "c"), (None, "c"), (2, None)],
        "k int, v string",
    )
    deduplicated = first_per_group(df.repartition(3), ["k"], ["v"])
    assert sorted_rows(deduplicated) == [(1, "a"), (2, None), (None, "c")]
    assert "1, Partial" in final_plan(deduplicated)


def test_lookup_join_splits_skewed_partition_even_with_grouped_lookup(spark):
    facts = spark.range(0, 60_000, 1, 8).selectExpr("IF(id % 3 = 0, 0, id) AS k", "id")
    lookup = first_per_group(
        spark.range(0, 60_000, 1, 8).selectExpr("id % 50000 AS k", "id AS v"),
        ["k"],
        ["v"],
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, skew_conf):
        assert "skew=true" in final_plan(lookup_join(facts, lookup, ["k"]))
        assert "skew=true" not in final_plan(facts.join(lookup, "k", "left"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, how):
    facts = spark.range(0, 30_000, 1, 16).selectExpr(
        "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 8 END AS k", "id"
    )
    lookup = spark.range(20_000).selectExpr("id AS k", "-id AS v")
    salted = apply_salted_joins(
        facts, facts, (facts.select("id"), ["id"], "left_semi"), (lookup, ["k"], how)
    )
    assert sorted_rows(salted) == sorted_rows(facts.join(lookup, "k", how))
    assert (
        len(
            {
                partition_id
                for key, partition_id in sorted_rows(
                    salted.select("k", F.spark_partition_id())
                )
                if key == 8
            }
        )
        > 3
    )


def test_constraint_check_counts_each_kind_of_violation(spark):
    dimension = TableSpec("dim", "id", required=("name",), widths={"name": 2})
    fact = TableSpec("fact", "id", dimensions={"dim_id": dimension})
    tables = {
        "dim": make_df(
            spark,
            [(1, "éé"), (1, "abc"), (None, None), (2, "a")],
            "id int, name string",
        ),
        "fact": make_df(
            spark, [(1, 1), (2, 9), (3, 9), (4, None)], "id int, dim_id int"
        ),
    }
    assert sorted_rows(
        check_constraints(tables, build_rules([dimension, fact], unmatched=True))
    ) == [
        ("dim", "id", "primary_key", 4, 3),
        ("dim", "name", "not_null", 4, 1),
        ("dim", "name", "width", 4, 1),
        ("fact", "dim_id", "foreign_key", 4, 2),
        ("fact", "dim_id", "unmatched", 4, 1),
        ("fact", "id", "primary_key", 4, 0),
    ]


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "trial").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_checkpoint_fallback_requires_warehouse_dir_accessible_to_all_tasks(
    spark, monkeypatch
):
    assert lineage._create_warehouse_subfolder(spark).startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )
    monkeypatch.setattr(lineage, "is_single_process", lambda _: False)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        lineage._create_warehouse_subfolder(spark)


def test_scratch_scope_deletes_own_tables_and_retains_results(spark):
    with scratch_scope():
        with scratch_scope() as retain:
            [intermediate] = scratch_tables(spark.range(3))
            result = retain(intermediate)
            intermediate_file, result_file = (
                Folder(spark, df.inputFiles()[0]) for df in (intermediate, result)
            )
        assert not intermediate_file.exists() and result.count() == 3
    assert not result_file.exists()


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_bloom_lookup_join_matches_plain_join_with_few_false_positives(spark, how):
    facts = spark.range(20_000).selectExpr("IF(id % 9 = 0, NULL, id) AS k", "id")
    lookup = spark.range(0, 30_000, 50).selectExpr("id AS k", "-id AS v")
    assert sorted_rows(bloom_lookup_join(facts, lookup, ["k"], how)) == sorted_rows(
        facts.join(lookup, "k", how)
    )
    assert maybe_matching(facts, lookup, ["k"]).count() < 400
