"""Byte-level BPE vocabularies and batch text encoding.

Pre-tokenization splits a text into pieces, roughly words, and tokens never cross piece boundaries. Most pieces
recur, so each distinct piece is encoded once and cached.
"""

import json
import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from milepost.llm.kernels.arrays import binary_array, flatten_strings

SLICE_BYTES = 2 << 20

_DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_PIECE_CACHE_SIZE = 600_000
_MAX_CACHED_PIECE_BYTES = 32

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# Contraction suffixes, each of which forms a separate piece with its leading apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Vocabulary files map printable bytes to themselves, and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + rank
    for rank, byte in enumerate(sorted(set(range(0x100)) - _PRINTABLE_BYTES))
}


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return model.get("type") == "BPE" and is_byte_level and not any(unsupported_options)


class Vocabulary:
    """A byte-level BPE file of the tokenizers library; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""

    def __init__(self, path: str | None = None):
        self.path = str(
            path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE)
        )
        spec = json.loads(Path(self.path).read_text("utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{self.path} is not a plain byte-level BPE tokenizer")
        ids = spec["model"]["vocab"]
        byte_decoder = {code: byte for byte, code in _BYTE_TO_CODE_POINT.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self.merges = [
            (ids[left], ids[right], ids[left + right]) for left, right in pairs
        ]
        self.byte_ids = [
            ids[chr(_BYTE_TO_CODE_POINT.get(byte, byte))] for byte in range(0x100)
        ]
        self.added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        tokens = {token_id: content for content, token_id in self.added.items()}
        for token_text, token_id in ids.items():
            if token_id not in tokens:
                tokens[token_id] = token_text.translate(byte_decoder).encode("latin-1")
        self.tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.large_binary(),
        )


class PreTokenizer:
    """Vectorised implementation of the byte-level split regex on UTF-8. Each added token is a separate piece."""

    def __init__(self, added_tokens: list[bytes]):
        self._added = re.compile(
            b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)
        self._classify(np.arange(0x80))

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Unseen code points are classified by ``tokenizers``, since Unicode versions differ on what is a letter.
        """
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        examples = {"a": _LETTER, "1": _NUMBER, "!": _OTHER}
        for code in np.unique(code_points[self._classes[code_points] == _UNKNOWN]):
            matches = (
                char_class
                for example, char_class in examples.items()
                if len(split(example + chr(code))) == 1
            )
            self._classes[code] = next(matches, _SPACE)
        return self._classes[code_points]

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(
            bytearray(data).translate(self._classes[:0x100].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self._classify(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def _added_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self._added.search(data):
            return []
        return [
            match.span()
            for bounds in zip(offsets, offsets[1:])
            for match in self._added.finditer(data, *bounds)
        ]

    def piece_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all pieces. Every text boundary is also a piece boundary."""
        classes = self._byte_classes(data)
        added_spans = self._added_spans(data, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[
            [boundary for span in added_spans for boundary in span]
        ] = True
        is_piece_start = is_hard_boundary.copy()
        is_piece_start[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))

        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_hard_boundary[1:-1]
        )
        while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation_byte
        is_piece_start[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_piece_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < len(data)]
            for distance, byte in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + distance] == byte)
                    & ~is_hard_boundary[matches + distance]
                ]
            is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in added_spans:
            is_piece_start[start + 1 : end] = False
        return np.flatnonzero(is_piece_start)


class TextEncoder:
    """Encodes texts using a function that maps the bytes of one piece to its token ids.

    At most ``cache_size`` cached pieces are carried over from one call to the next.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        encode_piece: Callable[[bytes], list[int]],
        cache_size=_PIECE_CACHE_SIZE,
    ):
        self.tokens = vocabulary.tokens
        self._added = vocabulary.added
        self._encode_piece = encode_piece
        self._splitter = PreTokenizer(list(vocabulary.added))
        self._remembered: dict[bytes, bytes] = {}
        self._room = cache_size

    def _learn(self, piece: bytes) -> bytes:
        ids = array(
            "i",
            [self._added[piece]] if piece in self._added else self._encode_piece(piece),
        ).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_BYTES:
            self._remembered[piece] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offsets into them."""
        # Evict the newest entries first, since frequent pieces tend to be cached early.
        while len(self._remembered) > self._room:
            self._remembered.popitem()
        data, offsets = flatten_strings(texts)
        piece_offsets = self._splitter.piece_offsets(data, offsets)
        pieces = binary_array(data, piece_offsets).dictionary_encode()
        get_cached = self._remembered.get
        compute = self._learn
        encoded = [
            get_cached(piece) or compute(piece)
            for piece in pieces.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, id_offsets = flatten_strings(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        return (
            ids.view(np.int32),
            id_offsets[np.searchsorted(piece_offsets, offsets)] // 4,
        )


def load_library_encoder(path: str | None) -> TextEncoder:
    """Load an encoder that delegates each piece to ``tokenizers`` and matches that library's ids for whole texts."""
    vocabulary = Vocabulary(path)
    model = Tokenizer.from_file(vocabulary.path).model
    byte_encoder = "".join(
        chr(_BYTE_TO_CODE_POINT.get(byte, byte)) for byte in range(0x100)
    )

    def encode_piece(piece: bytes) -> list[int]:
        return [
            token.id
            for token in model.tokenize(piece.decode("latin-1").translate(byte_encoder))
        ]

    return TextEncoder(vocabulary, encode_piece)


def decode_ids(tokens: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Decode lists of token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
    unknown = np.flatnonzero(~((ids >= 0) & (ids < len(tokens))))
    data, token_offsets = flatten_strings(
        tokens.take(np.delete(ids, unknown).astype(np.int32, copy=False))
    )
    bounds = token_offsets[offsets - np.searchsorted(unknown, offsets)].tolist()
    return pa.array(
        [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(bounds, bounds[1:])
        ],
        pa.string(),
    )
