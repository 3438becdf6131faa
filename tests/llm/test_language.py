"""Test language profiles against reference n-gram counts and check held-out accuracy."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from milepost.llm import language, queries
from milepost.llm.kernels import ngrams
from tests.llm.samples import collect_by_id, make_documents, random_text

SYLLABLES = {"north": "sk ør ve ny kj el da en", "south": "ca ñi lo es ra mi da en"}


def reference_counts(text):
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in range(1, 6)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return counts


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (seed, random_text(seed, 300, syllables=SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    return language.fit_profiles(
        make_documents(
            spark, [*rows, (50, None, "north"), (51, "text", None), (52, "1", "none")]
        )
    )


def test_ngram_counts_and_ranks_match_reference():
    texts = [" Ab aB, ÑANDÚ 12 x_y ", "  ", f" {random_text(1, 60_000)} "]
    keys, counts = ngrams.count_ngrams(
        pa.array(texts), np.arange(3), ngrams.letter_table(), 5
    )
    hashes, sizes = ngrams.top_k_ngrams(keys, counts, 3, 20)
    counts_by_key = dict(zip(keys.tolist(), counts.tolist()))
    for row, (text, ranked) in enumerate(
        zip(texts, np.split(hashes, np.cumsum(sizes)))
    ):
        expected = sorted(reference_counts(text).values(), reverse=True)
        assert sorted(counts[keys >> 32 == row], reverse=True) == expected
        assert [
            counts_by_key[row << 32 | ngram_hash] for ngram_hash in ranked.tolist()
        ] == expected[:20]


def test_distance_is_sum_of_rank_differences():
    # In rank order, language a has hashes 1, 2, 3 and language b has hashes 3, 4.
    entries = np.array([0, 0, 0, 1, 1]), np.array([0, 1, 2, 0, 1])
    model = language.LanguageProfiles(
        ["a", "b"], np.array([1, 2, 3, 4]), np.array([0, 1, 2, 4, 5]), *entries, 10, 5
    )
    similarity = model.closeness(np.array([2, 1, 3, 9]), np.array([4]))
    assert similarity.tolist() == [
        [pytest.approx(1 - 12 / 40), pytest.approx(1 - 32 / 40)]
    ]


def test_handles_edge_case_rows_and_scores_long_text_in_full(spark, profiles):
    north, south = (
        random_text(99, 20_000 * scale, syllables=syllables)
        for scale, syllables in enumerate(SYLLABLES.values(), 1)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = ½ 👧"),
        (None, north[:60], "south"),
        (4, f"{north} {south} {south}"),
    ]
    docs = make_documents(spark, [*rows, (5, "совсем другой язык")])
    actual = collect_by_id(language.identify_language(docs, profiles))
    assert [actual[doc_id][1:3] for doc_id in (1, 2, 3, 5)] == [
        *[("und", 0)] * 3,
        ("north", 0),
    ]
    assert (actual[None].lang_pred, actual[4].lang_pred) == ("north", "south")
    filtered = language.filter_by_language(docs.union(docs), profiles)
    assert filtered.columns == docs.columns and Counter(
        row.doc_id for row in filtered.collect()
    ) == {None: 2, 4: 2}
    assert collect_by_id(
        language.filter_by_language(docs, profiles, languages=["south"])
    ).keys() == {4}


def test_unlabelled_corpus_predicts_undetermined_and_keeps_alphabetic_text(spark):
    docs = make_documents(spark, [(1, "some words"), (2, "123")])
    empty_profiles = language.fit_profiles(docs)
    assert {
        row.lang_pred
        for row in language.identify_language(docs, empty_profiles).collect()
    } == {"und"}
    assert collect_by_id(language.filter_by_language(docs, empty_profiles)).keys() == {
        1
    }


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    predictions = queries.predicted_languages(spark, sample_dir).join(docs, "doc_id")
    is_correct = (F.col("lang_pred") == F.col("lang")).cast("int")
    accuracy, min_score, max_score = (
        predictions.filter("held_out")
        .agg(F.avg(is_correct), F.min("score"), F.max("score"))
        .first()
    )
    assert accuracy >= 0.97 and 0 <= min_score <= max_score <= 1
