"""BPE encoding by dynamic programming over the prefixes of a piece, instead of iterative merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that BPE
encodes their concatenated bytes as those two tokens. Each prefix of a piece therefore has exactly one last token:
among the tokens that end there, the one that is compatible with the last token of the preceding prefix.
"""

import ahocorasick

from milepost.llm.kernels.byte_level import Vocabulary

_PAIR_CACHE_SIZE = 80_000
_SINGLE_BYTE = -1


class PrefixEncoder:
    """Encodes a piece in linear time."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = vocabulary.tokens.to_pylist()
        self._size = len(tokens)
        self._parts = [(left, right) for left, right, _ in vocabulary.merges]
        self._merge_ranks = {
            left * self._size + right: rank
            for rank, (left, right) in enumerate(self._parts)
        }
        self._verdicts: dict[int, bool] = {}

        # Map each token to the rank of the merge that produces it. Tokens unreachable by BPE are omitted.
        self._made_at = dict.fromkeys(vocabulary.byte_ids, _SINGLE_BYTE)
        for rank, (left, right, token) in enumerate(vocabulary.merges):
            if (
                left in self._made_at
                and right in self._made_at
                and self._stay_apart(left, right, rank)
            ):
                self._made_at[token] = rank

        # At each byte position, the Aho-Corasick automaton yields the tokens that end there, longest first.
        self._automaton = ahocorasick.Automaton()
        for token in self._made_at:
            self._automaton.add_word(
                tokens[token].decode("latin-1"), (token, len(tokens[token]))
            )
        self._automaton.make_automaton()
        self._lengths = list(map(len, tokens))

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge with a rank below ``rank_limit`` crosses the boundary between the two tokens.

        Works by undoing the merges on either side of the boundary, latest first.
        """
        while (
            self._merge_ranks.get(left * self._size + right, rank_limit) >= rank_limit
        ):
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._parts[left_rank][1]
            elif right_rank == _SINGLE_BYTE:
                return True
            else:
                # When the same merge matches at two positions, the leftmost is applied first.
                rank_limit = right_rank + 1
                right = self._parts[right_rank][0]
        return False

    def __call__(self, piece: bytes) -> list[int]:
        """Return the BPE token ids of the piece."""
        pair_cache = self._verdicts
        vocab_size = self._size
        last_tokens, expected_end = [], 0
        for end, (token, length) in self._automaton.iter(piece.decode("latin-1")):
            if end != expected_end:
                continue
            if length <= end:
                pair = last_tokens[end - length] * vocab_size + token
                compatible = pair_cache.get(pair)
                if compatible is None:
                    if len(pair_cache) >= _PAIR_CACHE_SIZE:
                        pair_cache.clear()
                    compatible = pair_cache[pair] = self._stay_apart(
                        *divmod(pair, vocab_size), len(self._parts)
                    )
                if not compatible:
                    continue
            last_tokens.append(token)
            expected_end += 1

        ids, end = [], len(piece) - 1
        while end >= 0:
            ids.append(last_tokens[end])
            end -= self._lengths[ids[-1]]
        return ids[::-1]
