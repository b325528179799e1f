"""Byte-level BPE encoding by dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *valid*, meaning that it encodes
to the same two tokens on its own (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Each prefix of a
piece therefore has exactly one possible last token: the one that forms a valid pair with the last token of the bytes
before it. A text's *prefix table* stores that token for every byte, and the encoding is recovered by backtracking
through it. No entry depends on later bytes of its piece, which makes appends and edits cheap and exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from wakeline.llm.texts import concat_text_bytes, to_list_array

# Pre-tokenization pattern for the rank files. Each match is a piece, which is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BYTE_TOKENS = 256
_TOKEN_BITS = 24

# Per-task cache size for token pair validity checks. Prime, because it is also the size of a hash table.
_REMEMBERED_PAIRS = 400_009

# Pieces up to this length are processed together, one byte per vectorized step. Longer ones are too rare to benefit.
_LOCKSTEP_BYTES = 64

_OTHER, _SPACE, _LINE_FEED, _LETTER, _DIGIT_OR_MARK = range(5)
_BYTE_KINDS = bytes(
    {32: _SPACE, 10: _LINE_FEED}.get(
        b,
        _LETTER if bytes([b]).isalpha() else _DIGIT_OR_MARK if 32 < b < 127 else _OTHER,
    )
    for b in range(256)
)


def index_tokens(tokens: Sequence[bytes]) -> dict:
    """Build the ``PrefixEncoder`` fields from tokens in rank order.

    Raises:
        ValueError: If the tokens are not a valid byte-level BPE vocabulary.
    """
    if sorted(tokens[:_BYTE_TOKENS]) != [
        bytes([value]) for value in range(_BYTE_TOKENS)
    ]:
        raise ValueError("the first 256 tokens must be the single bytes")
    ranks = {token: rank for rank, token in enumerate(tokens[:_BYTE_TOKENS])}
    halves = {}
    merges = {}
    for rank, token in enumerate(tokens[_BYTE_TOKENS:], _BYTE_TOKENS):
        splits = (
            (ranks.get(token[:i]), ranks.get(token[i:])) for i in range(1, len(token))
        )
        pair = next(
            (
                pair
                for pair in splits
                if None not in pair and _is_valid_token_pair(*pair, halves, merges)
            ),
            None,
        )
        if pair is None:
            raise ValueError(f"no merge of earlier tokens gives token {rank}")
        ranks[token], halves[rank], merges[pair] = rank, pair, rank

    suffixes = list(
        dict.fromkeys(token[i:] for token in tokens for i in range(len(token)))
    )
    suffix_ids = {
        b"": -1,
        **{suffix: suffix_id for suffix_id, suffix in enumerate(suffixes)},
    }
    return {
        "tokens": list(tokens),
        "ranks": ranks,
        "halves": halves,
        "merges": merges,
        "sizes": np.array([len(token) for token in tokens]),
        "suffixes": pd.Index(
            [suffix_ids[suffix[1:]] << 8 | suffix[0] for suffix in suffixes]
        ),
        "suffix_ranks": np.array([ranks.get(suffix, -1) for suffix in suffixes]),
    }


@dataclass
class PrefixEncoder:
    """Computes prefix tables within a single task.

    Attributes:
        halves: Maps each merged token to the pair it was merged from; ``merges`` is the inverse mapping.
        suffixes: Every token suffix, packed as ``(id of suffix[1:]) << 8 | suffix[0]``.
        suffix_ranks: The token rank of each suffix, or -1 if the suffix is not a token.
    """

    tokens: list[bytes]
    ranks: dict[bytes, int]
    halves: dict[int, tuple[int, int]]
    merges: dict[tuple[int, int], int]
    sizes: np.ndarray
    suffixes: pd.Index
    suffix_ranks: np.ndarray

    def __post_init__(self):
        halves, merges = self.halves, self.merges
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._apart = lru_cache(_REMEMBERED_PAIRS)(
            lambda pair: pair >= 0
            and _is_valid_token_pair(*divmod(pair, 1 << _TOKEN_BITS), halves, merges)
        )
        self._verdicts = np.full(_REMEMBERED_PAIRS, -1 << 1)

    def extend(self, table: list[int], piece: bytes) -> list[int]:
        """Extend the partial prefix table ``table`` in place to cover the whole piece."""
        start = len(table)
        for end in range(len(table) + 1, len(piece) + 1):
            # Only one candidate is valid, so try the likeliest first: the previous last token extended by one byte.
            fallback = end
            while True:
                token = self.ranks.get(piece[start:end])
                if token is not None and (
                    not start or self._apart(table[start - 1] << _TOKEN_BITS | token)
                ):
                    break
                start = fallback = fallback - 1
            table.append(token)
        return table

    def table(
        self, text: bytes, old_table: Sequence[int] = (), old_text: bytes = b""
    ) -> list[int]:
        """Build a text's prefix table, reusing ``old_table`` up to where its pieces diverge from ``old_text``."""
        table: list[int] = []
        old_pieces = iter(self._pieces(old_text))
        for piece in self._pieces(text):
            old_piece = next(old_pieces, b"")
            reusable_entries = old_table[
                len(table) : len(table) + _common_prefix_length(piece, old_piece)
            ]
            table += self.extend(list(reusable_entries), piece)
            if piece != old_piece:
                old_pieces = iter(())
        return table

    def edited_table(self, old_table: list[int], old: bytes, new: bytes) -> list[int]:
        """Derive the prefix table of ``new`` from that of ``old``, or rebuild it if ``old_table`` is the wrong size."""
        if len(old_table) != len(old):
            return self.table(new)
        prefix_len = _common_prefix_length(old, new)
        suffix_len = _common_prefix_length(
            old[prefix_len:][::-1], new[prefix_len:][::-1]
        )
        # A split point depends on the two bytes on either side of it.
        split_points = _find_safe_split_points(new, np.array([0, len(new)]))
        head_len = split_points[split_points + 2 <= prefix_len].max(initial=0)
        tail_len = len(new) - split_points[
            split_points - 2 >= len(new) - suffix_len
        ].min(initial=len(new))
        stale_slice = slice(head_len, len(old) - tail_len)
        recomputed = self.table(
            new[head_len : len(new) - tail_len],
            old_table[stale_slice],
            old[stale_slice],
        )
        return old_table[:head_len] + recomputed + old_table[stale_slice.stop :]

    def tables(self, texts: pa.Array) -> pa.ListArray:
        """Return the prefix tables for a batch of texts."""
        return self._for_texts(texts, read_off=False)

    def encodings(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for a batch of texts."""
        return self._for_texts(texts, read_off=True)

    def token_ends(self, table: Sequence[int], start: int, end: int) -> list[int]:
        """Return the ascending table indices of the tokens that encode the pieces from ``start`` to ``end``."""
        indices = []
        while end > start:
            indices.append(end - 1)
            end -= len(self.tokens[table[end - 1]])
        return indices[::-1]

    def _pieces(self, text: bytes) -> list[bytes]:
        return [piece.encode() for piece in self._split(text.decode())]

    def _for_texts(self, texts: pa.Array, read_off: bool) -> pa.ListArray:
        """Encode each distinct segment between safe split points once, then concatenate the results for each text.

        Returns token ids if ``read_off`` is true, and full prefix tables otherwise.
        """
        data, text_bounds = concat_text_bytes(texts)
        split_points = _find_safe_split_points(data, text_bounds)
        segments = _to_binary_array(data, split_points).dictionary_encode()
        data, bounds = concat_text_bytes(segments.dictionary)

        is_single_word = pc.match_substring_regex(
            segments.dictionary.cast(pa.large_string()), r"^ ?\pL+$"
        )
        inner_split_points = []
        for i in np.flatnonzero(~is_single_word.to_numpy(zero_copy_only=False)):
            pieces = self._pieces(data[bounds[i] : bounds[i + 1]])
            inner_split_points += [
                bounds[i] + end for end in accumulate(map(len, pieces[:-1]))
            ]
        entries, is_token_end = self._solve(
            data, np.sort(np.append(bounds, np.array(inner_split_points, np.int64)))
        )

        if read_off:
            entries, bounds = entries[is_token_end], np.searchsorted(
                np.flatnonzero(is_token_end), bounds
            )
        result_bytes, result_bounds = concat_text_bytes(
            _to_binary_array(entries.astype(np.int32), 4 * bounds).take(
                segments.indices
            )
        )
        return to_list_array(
            np.frombuffer(result_bytes, np.int32),
            result_bounds[np.searchsorted(split_points, text_bounds)] // 4,
        )

    def _solve(self, data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated prefix tables of the pieces delimited by ``bounds``, and a mask of token ends."""
        table = np.zeros(len(data), np.int64)
        is_token_end = np.zeros(len(data), bool)
        is_long = np.diff(bounds) > _LOCKSTEP_BYTES
        for start, end in zip(
            bounds[:-1][is_long].tolist(), bounds[1:][is_long].tolist()
        ):
            table[start:end] = self.extend([], data[start:end])
            is_token_end[self.token_ends(table, start, end)] = True

        starts = bounds[:-1][~is_long]
        ends = bounds[1:][~is_long]
        lengths = ends - starts
        for prefix_len in range(lengths.max(initial=0)):
            self._advance(
                table,
                np.frombuffer(data, np.uint8),
                starts[lengths > prefix_len] + prefix_len,
                prefix_len,
            )
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self.sizes[table[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        return table, is_token_end

    def _advance(
        self, table: np.ndarray, data: np.ndarray, entries: np.ndarray, prefix_len: int
    ) -> None:
        """Run one vectorized step of ``extend``: fill the entry after the first ``prefix_len`` of each piece."""
        suffix_ids = np.full(len(entries), -1)
        for lookback in range(prefix_len + 1):
            suffix_ids = self.suffixes.get_indexer(
                suffix_ids << 8 | data[entries - lookback]
            )
            table[entries] = candidates = self.suffix_ranks[suffix_ids]
            if lookback == prefix_len or not len(entries):
                return
            unresolved = np.flatnonzero(
                ~self._all_apart(
                    table[entries - lookback - 1] << _TOKEN_BITS | candidates
                )
            )
            entries = entries[unresolved]
            suffix_ids = suffix_ids[unresolved]

    def _all_apart(self, pairs: np.ndarray) -> np.ndarray:
        """Return a mask of valid token pairs, mostly from cache. A pair of -1 (a non-token suffix) is invalid."""
        cached = self._verdicts[pairs % len(self._verdicts)]
        cache_misses = np.flatnonzero(cached >> 1 != pairs)
        codes, distinct_pairs = pd.factorize(pairs[cache_misses])
        new_entries = distinct_pairs << 1 | np.fromiter(
            map(self._apart, distinct_pairs.tolist()), bool
        )
        self._verdicts[distinct_pairs % len(self._verdicts)], cached[cache_misses] = (
            new_entries,
            new_entries[codes],
        )
        return cached & 1 == 1


def _is_valid_token_pair(
    left: int,
    right: int,
    halves: dict[int, tuple[int, int]],
    merges: dict[tuple[int, int], int],
) -> bool:
    """Return whether encoding the concatenated bytes of two tokens yields the same two tokens.

    Undoes their merges in reverse order to check whether a merge across the boundary would have been applied first.
    Among merges of equal rank, the leftmost takes precedence.
    """
    rank_limit = _BYTE_TOKENS + len(merges)
    while merges.get((left, right), rank_limit) >= rank_limit:
        if left < _BYTE_TOKENS and right < _BYTE_TOKENS:
            return True
        if left > right:
            rank_limit, left = left, halves[left][1]
        else:
            rank_limit, right = right + 1, halves[right][0]
    return False


def _find_safe_split_points(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Return the offsets at which concatenated texts can be split without changing what ``SPLIT_PATTERN`` matches.

    Only ASCII is considered. It is safe to split after a letter followed by a non-letter, before a space adjacent to
    a visible character, and on both sides of a line feed between two visible characters.
    """
    kinds = np.frombuffer(bytearray(data).translate(_BYTE_KINDS), np.uint8)
    # Mask each text's first and last byte so that they cannot affect split points in adjacent texts.
    kinds[text_bounds[text_bounds < len(data)]] = kinds[
        text_bounds[text_bounds > 0] - 1
    ] = _OTHER
    before = kinds[:-2]
    current = kinds[1:-1]
    after = kinds[2:]
    is_lone_line_feed = (
        (current == _LINE_FEED) & (before >= _LETTER) & (after >= _LETTER)
    )
    is_word_end = (before == _LETTER) & (current != _LETTER) & (current != _OTHER)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-2] = (
        is_word_end
        | is_lone_line_feed
        | ((current == _SPACE) & ((before >= _LETTER) | (after >= _LETTER)))
    )
    is_split_point[2:-1] |= is_lone_line_feed
    is_split_point[text_bounds] = True
    return np.flatnonzero(is_split_point)


def _to_binary_array(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def _common_prefix_length(one: bytes, other: bytes) -> int:
    length = min(len(one), len(other))
    if one[:length] == other[:length]:
        return length
    return int(
        np.argmax(
            np.frombuffer(one, np.uint8, length)
            != np.frombuffer(other, np.uint8, length)
        )
    )
