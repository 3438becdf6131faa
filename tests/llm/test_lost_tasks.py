"""Test that results are unchanged when the first attempt of each ``mapInArrow`` task fails partway through."""

from itertools import islice

import pytest
from pyspark import TaskContext

from milepost.llm import jaccard, recurrence, substrings, token_store
from tests.llm.samples import (
    collect_by_id,
    make_documents,
    apply_random_edits,
    random_text,
)
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_substrings import brute_force_windows

ROWS = [
    (seed, apply_random_edits(random_text(seed % 8, 200), seed, seed % 3))
    for seed in range(24)
]


@pytest.fixture(autouse=True)
def first_attempts_fail(spark, monkeypatch):
    n_retries = spark.sparkContext.accumulator(0)

    def fail_first_attempt(task):
        def wrapper(batches):
            if TaskContext.get().attemptNumber() == 0:
                yield from islice(task(batches), 2)
                raise ConnectionError("a lost executor, made up for the test")
            n_retries.add(1)
            yield from task(batches)

        return wrapper

    for module in (jaccard, recurrence, substrings, token_store):
        monkeypatch.setattr(module, "releasing_memory", fail_first_attempt)
    yield
    assert n_retries.value > 0


def test_token_store_ignores_files_from_failed_attempts(spark, tmp_path, library_ids):
    store = token_store.TokenStore(spark, str(tmp_path))
    store.write(make_documents(spark, ROWS), end_id=2, segment_bytes=2000)
    assert (
        len(list((tmp_path / "codes").iterdir()))
        == 2 * store.manifest.select("file").distinct().count()
    )
    stored = sorted(store.read().collect(), key=lambda row: row.start)
    assert [(row.doc_id, row.ids) for row in stored] == [
        (doc_id, [*library_ids(text), 2]) for doc_id, text in ROWS
    ]


def test_retries_do_not_double_count_windows(spark):
    assert collect_by_id(
        substrings.remove_repeated_substrings(make_documents(spark, ROWS))
    ) == brute_force_windows(ROWS, 200)


def test_retries_do_not_drop_or_double_count_links(spark):
    assert collect_by_id(
        jaccard.similarity_classes(make_documents(spark, ROWS))
    ) == brute_force_clusters(ROWS)
