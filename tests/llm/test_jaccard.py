"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import re
from itertools import combinations

import pytest

from milepost.llm import jaccard, queries, recurrence
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    expected_clusters,
    make_documents,
    apply_random_edits,
    random_text,
)


def brute_force_clusters(rows, shingle_size=5, threshold_pct=75):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    words = expected_clusters(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return {
        doc_id: (doc_id, len(shingles[doc_id]), *words[doc_id]) for doc_id in shingles
    }


def numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


@pytest.fixture(scope="module")
def corpus():
    base = random_text(1, 120)
    footer = random_text(2, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("Two Words", "two\twords\n", "ÉCOLE ici", "école ici"),
        *[base] * 30,
        *(apply_random_edits(base, seed, seed % 5) for seed in range(70)),
        *(f"{random_text(seed, seed % 14)} {footer}" for seed in range(100, 160)),
        *(numbered_words(step * 5, step * 5 + 50) for step in range(20)),
        *(numbered_words(1000, end) for end in (1033, 1034, 1044)),
        random_text(3, 60_000),
        apply_random_edits(random_text(3, 60_000), 0, 1000),
    ]
    return [(7 * (len(texts) - i) - 500, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "percent", "block_items"),
    [(5, 75, 1024), (5, 75, 4), (2, 40, 16), (3, 100, 16)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, corpus, width, percent, block_items
):
    actual = jaccard.similarity_classes(
        make_documents(spark, corpus), width, percent / 100, block_items
    )
    assert collect_by_id(actual) == brute_force_clusters(corpus, width, percent)


def test_skipping_connected_blocks_preserves_clusters(spark, corpus):
    actual = jaccard.similarity_classes(
        make_documents(spark, corpus), block_items=4, count_links=False
    )
    assert collect_by_id(actual) == {
        doc_id: row[:3] for doc_id, row in brute_force_clusters(corpus).items()
    }


def test_incremental_bucket_pruning_preserves_results(spark, corpus, monkeypatch):
    monkeypatch.setattr(recurrence, "_THINNED_FROM", 50)
    monkeypatch.setattr(jaccard, "_SLICE_BYTES", 1000)
    assert collect_by_id(
        jaccard.similarity_classes(make_documents(spark, corpus))
    ) == brute_force_clusters(corpus)


def test_null_and_duplicate_ids(spark):
    text = random_text(1, 30)
    docs = make_documents(
        spark,
        [
            (1, text),
            (1, text),
            (2, text),
            (2, "shorter"),
            (None, text),
            (3, None),
            (3, None),
        ],
    )
    assert collect_by_id(jaccard.similarity_classes(docs)) == {
        1: (1, 26, 1, 1),
        2: (2, 26, 1, 1),
        3: (3, 0, 3, 0),
    }
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduplicated.collect()) == [
        "1",
        "3",
        "None",
    ]


def test_query_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_by_id(
        queries.jaccard_classes(spark, data_dir)
    ) == brute_force_clusters(rows)
