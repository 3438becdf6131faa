"""Test detection of verbatim and reparameterised benchmark contamination. The questions are synthetic."""

from collections import Counter

import pytest

from milepost.llm import decontamination, queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
)

QUESTION = (
    "{0} cycles {2} {4} to the lake while {1} walks {3} {4} along the river. "
    "How much farther than {1} has {0} gone when they meet for lunch?"
)
ITEM = QUESTION.format("Mara", "Jonas", 12, 5, "km")
FIGURES = "3 1 4 1 5 9 2 6 5 3 5 8 9 7 9 3"
SHORT = "Which river flows through Lyon?"

# (text, expected contaminated flag, expected reparameterised flag)
CASES = [
    (f"{random_text(1, 200)}\n{ITEM} {random_text(2, 50)}", True, False),
    (f"{random_text(3, 80_000)} {ITEM}", True, False),
    (ITEM.lower(), True, False),
    (ITEM.upper().replace(" ", " | "), True, False),
    (QUESTION.format("Ilse", "Pedro", "1,200.5", "seven", "miles"), True, True),
    (QUESTION.format("Ilse Marie", "Pedro", 3, 4, "feet"), True, True),
    (QUESTION.format("Ilse", "Ilse", 3, 4, "feet"), False, False),
    (
        QUESTION.format("Ilse", "Pedro", 3, 4, "feet").replace(
            "than Pedro has Ilse", "than Omar has Yuki"
        ),
        False,
        False,
    ),
    (" ".join(ITEM.split()[:9]), False, False),
    (random_text(4, 500), False, False),
    (f"Digits: {FIGURES}.", True, False),
    (" ".join(map(str, range(100))), False, False),
    (f"Quiz. {SHORT} Think!", True, False),
    ("Yes indeed", False, False),
    *((text, False, False) for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        (1, ITEM),
        (1, ITEM),
        (2, FIGURES),
        (None, SHORT),
        (4, None),
        (5, ""),
        (6, "Yes indeed"),
    ]
    return spark.createDataFrame(rows, "item_id bigint, text string")


def test_flags_only_copies_and_consistent_reparameterisations(spark, items):
    docs = make_documents(spark, enumerate(text for text, *_ in CASES))
    actual = collect_by_id(decontamination.flag_contamination(docs, items))
    flags = [
        (actual[doc_id].contaminated, actual[doc_id].reparameterised)
        for doc_id in range(len(CASES))
    ]
    assert flags == [case[1:] for case in CASES]
    assert (actual[0].item_ids, actual[0].coverage, actual[4].coverage) == ([1], 1, 1)


def test_filters_rows_independently_with_null_or_duplicate_ids(spark, items):
    docs = make_documents(
        spark,
        [(None, ITEM), (None, "clean"), *[(1, ITEM), (1, "clean")] * 2, (2, None)],
    )
    clean_docs = decontamination.drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert Counter(row[:2] for row in clean_docs.collect()) == {
        (None, "clean"): 1,
        (1, "clean"): 2,
        (2, None): 1,
    }


def test_empty_tables(spark, items):
    assert (
        decontamination.flag_contamination(make_documents(spark, []), items).collect()
        == []
    )
    assert (
        not decontamination.flag_contamination(
            make_documents(spark, [(1, ITEM)]), items.limit(0)
        )
        .first()
        .contaminated
    )


def test_query_flags_only_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    docs, benchmark = (
        queries.read_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = {
        doc.doc_id: [item.item_id for item in benchmark if item.text in doc.text]
        for doc in docs
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.item_ids
        for row in queries.benchmark_leaks(spark, sample_dir).collect()
    } == expected
