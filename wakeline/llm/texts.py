"""Vectorized tokenization and hashing of text batches, without creating a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text a task processes at a time. This bounds memory usage and keeps the arrays in the CPU cache.
SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _build_byte_class_table(letter: int, punctuation: int) -> bytes:
    all_bytes = (bytes([value]) for value in range(256))
    return bytes(
        0 if b.isspace() else letter if b.isalnum() or not b.isascii() else punctuation
        for b in all_bytes
    )


# Tokenization tables. A word is a run of bytes of one class; class 0, which includes ASCII whitespace, is a delimiter.
NON_WHITESPACE_CLASSES = _build_byte_class_table(letter=1, punctuation=1)
ALNUM_CLASSES = _build_byte_class_table(letter=1, punctuation=0)
ALNUM_PUNCTUATION_CLASSES = _build_byte_class_table(letter=1, punctuation=2)


def sanitize_text(text: Column | str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 bytes."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func``, which returns one result per text, to a column slice by slice. Nulls become empty strings."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return F.arrow_udf(apply_to_slices, result_type)(sanitize_text(text))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive row slices of at most ``slice_bytes`` plus one text. Texts are never split."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        np.diff(sizes_to_bounds(sizes)[:-1] // slice_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and each text's byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return values[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def folded(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each non-ASCII punctuation mark or symbol with a space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]", " "
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as byte ranges in a shared buffer. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes) -> "Words":
        """Tokenize the texts using one of the byte class tables above."""
        data, text_bounds = concat_text_bytes(texts)
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[run_bounds[:-1]] != 0)
        starts = run_bounds[word_runs]
        return cls(
            data,
            starts,
            run_bounds[word_runs + 1] - starts,
            np.searchsorted(starts, text_bounds),
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes if given."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            ),
        )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the rows of each segment. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(bounds))
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=sums.dtype)
    return sums


def lag_within_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Lag the values by one position within each segment, filling the first position with 0."""
    shifted = np.insert(values, 0, 0)
    shifted[bounds] = 0
    return shifted[:-1]


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
