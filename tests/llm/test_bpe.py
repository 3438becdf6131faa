"""Test the dynamic programming BPE encoder against the tokenizers library."""

import hashlib
import os
import random
import struct
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import bpe, queries
from milepost.llm.kernels.byte_level import (
    TextEncoder,
    Vocabulary,
    load_library_encoder,
)
from milepost.llm.kernels.prefix_bpe import PrefixEncoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
)

FRAGMENTS = [
    *" \n\t'stdm1!a=é語  \u0085",
    "re",
    "ll",
    "ve",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "👧",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module", params=["prefixes", "library"])
def encode(request):
    vocabulary = Vocabulary()
    use_prefix_encoder = request.param == "prefixes"
    encoder = (
        TextEncoder(vocabulary, PrefixEncoder(vocabulary))
        if use_prefix_encoder
        else load_library_encoder(None)
    )

    def encode_texts(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        return [ids[start:end].tolist() for start, end in pairwise(offsets)]

    return encode_texts


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        TEXTS | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encode_matches_library_on_arbitrary_text(encode, library_ids, texts):
    assert encode(texts) == [library_ids(text) for text in texts]


def test_encode_matches_library_on_full_vocabulary_and_tied_merges(
    encode, tokenizer, library_ids
):
    rng = random.Random(1)
    ids = list(range(tokenizer.get_vocab_size()))
    rng.shuffle(ids)
    runs = [
        pattern * count
        for pattern in ("a", "=", "ab", "0", " ", "-.")
        for count in range(1, 70)
    ]
    texts = [
        tokenizer.decode(ids, skip_special_tokens=False),
        *runs,
        "".join(rng.choices("aeinst", k=20_000)),
    ]
    assert encode(texts) == [library_ids(text) for text in texts]


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_with_edge_case_rows(spark, packed):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 400_000)]),
        (None, "no id"),
        (3, "x"),
        (3, "again"),
    ]
    decoded = bpe.decode(
        bpe.encode(make_documents(spark, rows), packed=packed)
    ).collect()
    assert sorted(map(tuple, decoded), key=str) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=str
    )


def test_decode_matches_library_on_invalid_ids(spark, tokenizer, library_ids):
    id_lists = [library_ids("語")[:1], [64, 10**6, 65], [50256], []]
    rows = [*enumerate(id_lists), (8, None), (9, [64, None, -1, 65])]
    decoded = dict(
        bpe.decode(
            spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
        ).collect()
    )
    assert decoded == {
        **dict(enumerate(tokenizer.decode_batch(id_lists, skip_special_tokens=False))),
        8: "",
        9: "ab",
    }


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_on_sample_data(spark, data_root, library_ids):
    data_dir = str(data_root / "sf0.001")
    expected = {}
    for doc_id, text in (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids = library_ids(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected[doc_id] = (doc_id, len(ids), *digests)
    assert collect_by_id(queries.bpe_round_trip(spark, data_dir)) == expected


def test_cache_eviction_bounds_size_and_preserves_token_ids():
    encoder = bpe.get_text_encoder()
    reference = load_library_encoder(None)
    for start in range(0, 200_000, 10_000):
        texts = pa.array([" ".join(map(str, range(start, start + 10_000)))])
        assert encoder.encode(texts)[0].tolist() == reference.encode(texts)[0].tolist()
    assert len(encoder._remembered) <= 150_000
