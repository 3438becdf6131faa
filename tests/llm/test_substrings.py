"""Test repeated substring removal against brute-force window counts, and the suffix index against sorted suffixes."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from milepost.llm import queries, substrings
from milepost.llm.kernels.arrays import to_offsets
from milepost.llm.kernels.burrows_wheeler import TextCollection, build_indexes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    random_text,
)


def brute_force_windows(rows, window):
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    counts = Counter(
        text[pos : pos + window]
        for text in texts.values()
        for pos in range(len(text) - window + 1)
    )
    expected = {}
    for doc_id, text in texts.items():
        removed_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                removed_mask[pos : pos + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        expected[doc_id] = (doc_id, len(text), sum(removed_mask), spans, kept_bytes)
    return expected


def build_text_index(texts, window, work_dir):
    offsets = to_offsets([len(text) for text in texts])
    collection = TextCollection(
        np.frombuffer(b"".join(texts), np.uint8), offsets, window
    )
    [index] = build_indexes([collection], work_dir.as_uri())
    return collection, index, offsets


def test_index_matches_naive_suffix_sort(tmp_path):
    # An 11-byte window yields single-byte symbols, numbered in order of first occurrence.
    texts = [b"abcabcabbacabca", b"abcabcabbacaa", b"cabcabcabbaca"]
    _, (bwt, lcp), _ = build_text_index(texts, 11, tmp_path)
    suffixes = sorted(
        (text[pos:], text_id, pos)
        for text_id, text in enumerate(texts)
        for pos in range(len(text) + 1)
    )
    assert bwt.tolist() == [
        texts[text_id][pos - 1] - ord("a") if pos else 0xFFFF
        for _, text_id, pos in suffixes
    ]
    prefix_lengths = [
        len(os.path.commonprefix([prev[0], curr[0]]))
        for prev, curr in zip(suffixes, suffixes[1:])
    ]
    assert lcp.tolist() == [0, *(min(length, 11) for length in prefix_lengths), 0]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("window", "n_texts"), [(1, 3), (12, 60), (13, 60), (16, 300), (24, 4000), (257, 3)]
)
def test_index_finds_exactly_the_repeated_windows(tmp_path, window, n_texts):
    rng = random.Random(window)
    texts = [
        bytes(rng.choices(b"\0\xff", k=window + rng.randrange(30)))
        for _ in range(n_texts)
    ]
    texts.append(texts[0] + b"x")
    collection, index, offsets = build_text_index(texts, window, tmp_path)
    windows = {
        offset + pos: text[pos : pos + window]
        for offset, text in zip(offsets, texts)
        for pos in range(len(text) - window + 1)
    }
    counts = Counter(windows.values())
    assert collection.repeated_positions(*index).tolist() == [
        pos for pos, text in windows.items() if counts[text] > 1
    ]


@pytest.mark.parametrize(
    ("window", "key_bytes"), [(200, 1 << 20), (200, 1000), (21, 100)]
)
def test_removal_matches_brute_force(spark, window, key_bytes):
    passage = random_text(1, 90, syllables="é ka lo ñu mi 語")
    split_text = random_text(2, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(seed, seed % 40)} {passage} {random_text(-seed - 1000, seed % 7)}"
            for seed in range(100, 140)
        ),
        *(apply_random_edits(random_text(3, 400), seed, 6) for seed in range(6)),
        *[random_text(4, 100)] * 3,
        *(
            f"{marker}{random_text(5 + length, 99)[:length]}{marker}"
            for length in (199, 200, 201)
            for marker in "12"
        ),
        *(
            "a" * 200,
            "b" * 201,
            "xyz" * 3000,
            f"<{random_text(8, 30)[:90] * 3}{random_text(8, 30)[:25]}>",
        ),
        *(split_text[:150], split_text[150:300], split_text[:300]),
        f"{random_text(9, 20_000)} {random_text(9, 50)}",
    ]
    rows = list(enumerate(texts))
    assert collect_by_id(
        substrings.remove_repeated_substrings(
            make_documents(spark, rows), window, key_bytes
        )
    ) == brute_force_windows(rows, window)


def test_duplicate_and_null_ids_do_not_affect_removal(spark):
    rows = [
        (1, random_text(1, 60)),
        (1, random_text(1, 60)),
        (None, random_text(2, 60)),
        (None, random_text(3, 60)),
        (1, random_text(4, 60)),
    ]
    actual = sorted(
        row.kept
        for row in substrings.remove_repeated_substrings(
            make_documents(spark, rows)
        ).collect()
    )
    assert actual == sorted([b"", b"", *(text.encode() for _, text in rows[2:])])


def test_empty_table(spark):
    assert (
        substrings.remove_repeated_substrings(make_documents(spark, [])).collect() == []
    )


def test_query_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_by_id(queries.repeated_substrings(spark, data_dir)) == {
        doc_id: (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force_windows(
            rows, 200
        ).values()
    }
