"""Shingling, SuperMinHash signatures and LSH banding for near-duplicate detection.

SuperMinHash is from Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from wakeline.llm.texts import (
    NON_WHITESPACE_CLASSES,
    GOLDEN_RATIO_64,
    Words,
    sizes_to_bounds,
    to_list_array,
    map_texts,
    mix64,
    ranges,
    segment_sums,
)

SIGNATURE_SIZE = 256


def sketch(text: Column | str, shingle_size: int, rows_per_band: int) -> Column:
    """Return a struct of ``n_shingles``, a 128-bit ``digest`` of the shingle set, and the LSH keys in ``bands``."""

    def compute_sketches(texts: pa.Array) -> pa.StructArray:
        shingles, bounds = hash_shingles(texts, shingle_size)
        digests = np.stack(
            [segment_sums(values, bounds) for values in (shingles, mix64(shingles))],
            axis=1,
        )
        band_keys = _compute_band_keys(
            compute_signatures(shingles, bounds), rows_per_band
        )
        columns = {
            "n_shingles": pa.array(np.diff(bounds)),
            "digest": pa.array([digest.tobytes() for digest in digests], pa.binary()),
            "bands": to_list_array(
                band_keys.ravel(), np.arange(len(texts) + 1) * band_keys.shape[1]
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    return map_texts(
        text, compute_sketches, "n_shingles bigint, digest binary, bands array<bigint>"
    )


def choose_rows_per_band(threshold: float, max_miss_rate: float) -> int:
    """Return the largest band size with a false negative rate of at most ``max_miss_rate`` at ``threshold``, or 1."""
    band_sizes = range(1, SIGNATURE_SIZE + 1)
    return max(
        (
            rows
            for rows in band_sizes
            if (1 - threshold**rows) ** (SIGNATURE_SIZE // rows) <= max_miss_rate
        ),
        default=1,
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles, and each text's offsets into that array.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_size`` words
    produces a single shingle of all its words, and a text with no words produces none.
    """
    words = Words.of(pc.ascii_lower(texts), NON_WHITESPACE_CLASSES)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that a short text's shingle does not include words from the next text.
    padded_bounds = sizes_to_bounds(word_counts + shingle_size)
    padded_hashes = np.zeros(padded_bounds[-1] + shingle_size, np.uint64)
    padded_hashes[ranges(padded_bounds[:-1], word_counts)] = words.hashes()
    window_hashes = np.zeros(padded_bounds[-1], np.uint64)
    for offset in range(shingle_size):
        window_hashes = (
            window_hashes * GOLDEN_RATIO_64
            + padded_hashes[offset : offset + padded_bounds[-1]]
        )

    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = mix64(window_hashes[ranges(padded_bounds[:-1], shingle_counts)])
    bounds = sizes_to_bounds(shingle_counts)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[bounds] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)


def compute_signatures(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute a ``SIGNATURE_SIZE``-slot signature per set. The fraction of equal slots estimates Jaccard similarity.

    Each element seeds its own random permutation of the slots. Its candidate value for the slot at rank ``j`` is ``j``
    plus a random fraction, and each slot keeps the minimum. All sets are processed together, one rank at a time. A set
    stops early once all its slots are filled, since later ranks cannot produce a smaller value.
    """
    empty_slot = np.iinfo(np.uint64).max
    signatures = np.full((len(bounds) - 1, SIGNATURE_SIZE), empty_slot, np.uint64)
    active_sets = np.flatnonzero(np.diff(bounds))
    sizes = np.diff(bounds)[active_sets]
    for rank in range(SIGNATURE_SIZE):
        elements = elements + GOLDEN_RATIO_64
        random_bits = mix64(elements)
        swap_indices = ((random_bits & 0xFFFFFF) * (SIGNATURE_SIZE - rank) >> 24).view(
            np.int64
        ) + rank
        slots = (
            _fisher_yates_step(permutations, columns, rank, swap_indices)
            if rank
            else swap_indices
        )
        np.minimum.at(
            signatures.ravel(),
            np.repeat(active_sets * SIGNATURE_SIZE, sizes) + slots,
            (random_bits >> 24) + (rank << 40),
        )

        has_empty_slots = signatures[active_sets].max(axis=1) == empty_slot
        if not has_empty_slots.any():
            break
        active_mask = np.repeat(has_empty_slots, sizes)
        active_sets = active_sets[has_empty_slots]
        sizes = sizes[has_empty_slots]
        elements = elements[active_mask]
        if rank:
            columns = columns[active_mask]
        else:
            # Large sets finish after the first rank, so permutations are only allocated for elements of small sets.
            permutations = np.empty((SIGNATURE_SIZE, len(elements)), np.uint8)
            permutations[:] = np.arange(SIGNATURE_SIZE, dtype=np.uint8)[:, None]
            columns = np.arange(len(elements))
            _fisher_yates_step(permutations, columns, 0, swap_indices[active_mask])
    return signatures


def _fisher_yates_step(
    permutations: np.ndarray, columns: np.ndarray, rank: int, swap_indices: np.ndarray
) -> np.ndarray:
    """Apply one Fisher-Yates step per column. Return the new values for row ``rank``, which is never read again."""
    flat_view = permutations.ravel()
    flat_indices = swap_indices * permutations.shape[1] + columns
    slots = flat_view[flat_indices]
    flat_view[flat_indices] = permutations[rank][columns]
    return slots


def _compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    n_bands = SIGNATURE_SIZE // rows_per_band
    salted = mix64(
        signatures[:, : n_bands * rows_per_band]
        + np.arange(n_bands * rows_per_band, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return (
        salted.reshape(len(signatures), n_bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )
