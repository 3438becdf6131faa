"""Test per-section token counts against a token-by-token reference based on the tokenizer library's offsets."""

import random

import pytest
from pyspark.sql import functions as F

from milepost.llm import token_counts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
)


def reference_token_counts(offsets, sections, rule):
    section_counts = [0.0] * len(sections)
    crossing_counts = [0] * len(sections)
    for token_start, token_end in offsets:
        overlaps = {
            idx: min(token_end, end) - max(token_start, start)
            for idx, (_, start, end) in enumerate(sections)
        }
        overlaps = {idx: size for idx, size in overlaps.items() if size > 0}
        for idx, size in overlaps.items():
            assigned_idx = {"first": min(overlaps), "last": max(overlaps)}.get(
                rule, max(overlaps, key=overlaps.get)
            )
            section_counts[idx] += (
                size / sum(overlaps.values())
                if rule == "proportional"
                else idx == assigned_idx
            )
            crossing_counts[idx] += size < token_end - token_start
    return section_counts, crossing_counts


@pytest.mark.parametrize("rule", token_counts.ALLOCATION_RULES)
def test_allocation_rules_match_reference(spark, tokenizer, rule):
    rng, rows = random.Random(1), []
    for doc_id, text in enumerate(
        [
            *EDGE_CASE_TEXTS,
            "Internationalization matters everywhere",
            random_text(1, 60),
        ]
        * 6
    ):
        boundaries = sorted(
            rng.choices(range(len(text or "") + 1), k=rng.randrange(30))
        )
        rows.append(
            (
                doc_id,
                text,
                [
                    ("part", *span)
                    for span in zip(boundaries, boundaries[1:])
                    if rng.random() < 0.8
                ],
            )
        )
    docs = spark.createDataFrame(
        rows,
        "doc_id bigint, text string, parts array<struct<a: string, b: int, c: int>>",
    )
    actual = collect_by_id(
        token_counts.count_tokens(docs.coalesce(2), F.col("parts"), rule)
    )
    for doc_id, text, sections in rows:
        offsets = tokenizer.encode(text or "", add_special_tokens=False).offsets
        section_counts, crossing_counts = reference_token_counts(
            offsets, sections, rule
        )
        assert [section[:3] for section in actual[doc_id].sections] == sections
        assert [
            section.n_tokens for section in actual[doc_id].sections
        ] == pytest.approx(section_counts)
        assert [
            section.n_crossing for section in actual[doc_id].sections
        ] == crossing_counts
        assert actual[doc_id][1:3] == (
            len(offsets),
            len(offsets) - round(sum(section_counts)),
        )


def test_per_line_counts_sum_to_document_total(spark, library_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "\n".join([random_text(1, 50)] * 8000)]),
        (None, "Title\n\n\nBody text"),
    ]
    actual = collect_by_id(token_counts.count_tokens(make_documents(spark, rows)))
    for doc_id, text in rows:
        assert (
            actual[doc_id].n_tokens
            == sum(line.n_tokens for line in actual[doc_id].sections)
            == len(library_ids(text))
        )
    expected_lines = [
        ("lead", 0, 6, 2, 1),
        ("body", 6, 7, 0, 1),
        ("body", 7, 8, 1, 0),
        ("body", 8, 17, 2, 0),
    ]
    assert actual[None].sections == expected_lines


def test_overlapping_and_out_of_range_sections_are_clipped(spark):
    sections = [
        ("late", 8, 99),
        ("early", -5, 3),
        ("within", 9, 10),
        ("overlapping", 2, 7),
        ("open", 0, None),
    ]
    schema = "doc_id bigint, text string, sections array<struct<name: string, start: int, end: int>>"
    docs = spark.createDataFrame(
        [(1, "one two three", sections), (2, "four", None)], schema
    ).coalesce(1)
    actual = collect_by_id(token_counts.count_tokens(docs, F.col("sections")))
    expected = {"early": 1, "open": 0, "overlapping": 1, "late": 1, "within": 0}
    assert {
        section.name: section.n_tokens for section in actual[1].sections
    } == expected
    assert actual[2] == (2, 1, 1, [])


def test_field_totals_include_duplicate_rows(spark):
    rows = [
        (1, "How many?", "Three"),
        (1, "How many?", "Three"),
        (2, None, "None at all"),
    ]
    text, sections = token_counts.concat_fields(["question", "answer"], " ")
    docs = spark.createDataFrame(
        rows, "doc_id bigint, question string, answer string"
    ).withColumn("text", text)
    totals = token_counts.sum_tokens_by_section(
        token_counts.count_tokens(docs.coalesce(1), sections)
    )
    assert collect_by_id(totals) == {
        "question": ("question", 3, 6, 0),
        "answer": ("answer", 3, 5, 3),
    }


def test_empty_table(spark):
    assert token_counts.count_tokens(make_documents(spark, [])).collect() == []
