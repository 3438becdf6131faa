"""Byte-level BPE encoding (dynamic programming over prefixes) and decoding. Neither requires a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm import corpus
from milepost.llm.kernels.arrays import (
    binary_array,
    flatten_strings,
    flatten_lists,
    list_array,
    split_batches,
)
from milepost.llm.kernels.byte_level import (
    SLICE_BYTES,
    TextEncoder,
    Vocabulary,
    decode_ids,
)
from milepost.llm.kernels.memory import releasing_memory
from milepost.llm.kernels.prefix_bpe import PrefixEncoder

# Kept small to limit memory: the automaton is already large, and encoding a batch uses about 30x the batch size.
_PIECE_CACHE_SIZE = 130_000
_ENCODE_BATCH_BYTES = 256 << 10


def get_text_encoder(tokenizer_path: str | None = None) -> TextEncoder:
    """Build the encoder held by each Python worker, sized to fit in memory alongside a full executor heap."""
    vocabulary = Vocabulary(tokenizer_path)
    return TextEncoder(vocabulary, PrefixEncoder(vocabulary), _PIECE_CACHE_SIZE)


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Encode texts as token ids, matching the tokenizers library without special tokens, truncation or padding.

    Returns one row per input row: ``doc_id``, ``n_tokens`` and ``ids``, which is an array or, if ``packed``, a binary
    value of little-endian 32-bit integers. With ``round_trip``, the same task also decodes the ids into ``decoded``.

    Null text is treated as empty and yields no ids. Texts and words are never truncated. Null and duplicate
    ``doc_id`` values are passed through.
    """
    encoder = corpus.broadcast_model(
        docs.sparkSession, get_text_encoder(tokenizer_path)
    )

    @releasing_memory
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _ENCODE_BATCH_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            ids_array = (
                binary_array(ids.astype("<u4"), offsets)
                if packed
                else list_array(ids, offsets)
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": ids_array,
            }
            if round_trip:
                columns["decoded"] = decode_ids(encoder.value.tokens, ids, offsets)
            yield pa.record_batch(columns)

    schema = (
        f"doc_id bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    )
    return corpus.select_texts(docs).mapInArrow(
        encode_batches, f"{schema}, decoded string" if round_trip else schema
    )


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows, packed or not, into ``(doc_id, text)``, keeping special tokens in the text.

    Null ``ids`` yield empty text, null and unknown ids are skipped, and a truncated character decodes to U+FFFD.
    """
    tokens = corpus.broadcast_model(
        encoded.sparkSession, Vocabulary(tokenizer_path).tokens
    )

    @releasing_memory
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SLICE_BYTES, column="ids"):
            if pa.types.is_list(batch["ids"].type):
                ids, offsets = flatten_lists(batch["ids"])
            else:
                data, byte_offsets = flatten_strings(batch["ids"].fill_null(b""))
                ids, offsets = data.view("<u4"), byte_offsets // 4
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": decode_ids(tokens.value, ids, offsets),
                }
            )

    token_ids = encoded.select(F.col("doc_id").cast("bigint"), "ids")
    return token_ids.mapInArrow(decode_batches, "doc_id bigint, text string")
