"""Additive fingerprints: a homomorphic multiset hash of a text's paragraphs.

Each paragraph is hashed to a wide vector of 32-bit lanes, and a fingerprint is the sum of those vectors modulo 2 ** 32
(Bellare and Micciancio, "A New Paradigm for Collision-free Hashing", 1997). As a result, paragraph order does not
matter, paragraphs can be added or removed without rehashing the rest of the text, and document fingerprints sum to the
fingerprint of their corpus.

In a paragraph's vector, the upper half of every lane is random and the lower half is +1 or -1. The lower halves thus
form a random projection of the multiset, which ``estimate_dice_similarity`` uses to estimate the overlap of two texts.

A paragraph is a non-empty line, compared exactly. A null or empty text has an all-zero fingerprint.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.texts import sizes_to_bounds, to_list_array, map_texts, segment_sums

# Enough to avoid accidental collisions. Use 1,024 lanes if an attacker might try to forge one.
LANES = 128

_LANE_MASK = (1 << 32) - 1
_PARAGRAPH_BATCH_SIZE = 4_096


def fingerprint(text: Column | str, lanes: int = LANES) -> Column:
    """Return the fingerprint of the full text as an array of ``lanes`` integers below 2 ** 32."""
    if lanes < 16 or lanes % 16:
        raise ValueError("the number of lanes must be a positive multiple of 16")
    return map_texts(
        text, lambda texts: _compute_fingerprints(texts, lanes), "array<bigint>"
    )


def with_fingerprints(docs: DataFrame, lanes: int = LANES) -> DataFrame:
    """Add or replace the ``fingerprint`` column, preserving all other columns and all rows, including duplicates."""
    return docs.withColumn("fingerprint", fingerprint("text", lanes))


def updated(current: Column, removed: Column, inserted: Column) -> Column:
    """Incrementally update a fingerprint, given the fingerprints of the removed and inserted paragraphs."""
    with_inserted = F.zip_with(
        current, inserted, lambda lane, inserted_lane: lane + inserted_lane
    )
    return F.zip_with(
        with_inserted,
        removed,
        lambda lane, removed_lane: (lane - removed_lane).bitwiseAND(_LANE_MASK),
    )


def aggregate_fingerprints(
    docs: DataFrame, keys: Sequence[str] = (), lanes: int = LANES
) -> DataFrame:
    """Compute one ``fingerprint`` over each group's paragraphs, regardless of their order or document boundaries.

    Compare these to check whether two copies of a corpus contain the same text. Each task shuffles one row per group.
    Null keys are grouped like any other value. With no keys, an empty table gives an all-zero fingerprint.
    """
    fingerprints = docs.select(*keys, fingerprint("text", lanes).alias("_lanes"))
    sum_exprs = (
        f"bigint(coalesce(sum(decimal(_lanes[{lane}]) + 0BD) % {_LANE_MASK + 1}, 0))"
        for lane in range(lanes)
    )
    return fingerprints.groupBy(*keys).agg(
        F.expr(f"array({', '.join(sum_exprs)}) AS fingerprint")
    )


def estimate_dice_similarity(left: Column, right: Column) -> Column:
    """Estimate the paragraph overlap of two texts (Dice coefficient, from 0 to 1) from their fingerprints.

    Equal fingerprints give exactly 1. The standard error is at most 1 / sqrt(lanes). A repeated paragraph is weighted
    by the square of its count.
    """

    def extract_projection(lane: Column) -> Column:
        return F.shiftright(F.shiftleft(lane, 48), 48)

    def sum_over_lanes(term_fn) -> Column:
        terms = F.zip_with(
            left,
            right,
            lambda a, b: term_fn(extract_projection(a), extract_projection(b)),
        )
        return F.aggregate(terms, F.lit(0).cast("long"), lambda acc, x: acc + x)

    dice = F.try_divide(
        sum_over_lanes(lambda a, b: 2 * a * b),
        sum_over_lanes(lambda a, b: a * a + b * b),
    )
    return F.when(left == right, 1.0).otherwise(F.greatest(dice, F.lit(0.0)))


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    return F.lower(
        F.array_join(F.transform(lanes, lambda lane: F.lpad(F.hex(lane), 8, "0")), "")
    )


def _compute_fingerprints(texts: pa.Array, lanes: int) -> pa.ListArray:
    paragraphs_by_text = [
        list(filter(None, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    paragraphs = [
        paragraph
        for text_paragraphs in paragraphs_by_text
        for paragraph in text_paragraphs
    ]
    bounds = sizes_to_bounds(
        [len(text_paragraphs) for text_paragraphs in paragraphs_by_text]
    )
    sums = np.zeros((len(texts), lanes), np.uint32)
    for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        vectors = _hash_paragraphs(
            paragraphs[start : start + _PARAGRAPH_BATCH_SIZE], lanes
        )
        sums += segment_sums(vectors, np.clip(bounds - start, 0, len(vectors)))
    return to_list_array(
        sums.ravel().astype(np.int64), np.arange(len(texts) + 1) * lanes
    )


def _hash_paragraphs(paragraphs: Sequence[bytes], lanes: int) -> np.ndarray:
    digest_size = 2 * lanes + lanes // 8
    digests = b"".join(
        [hashlib.shake_128(paragraph).digest(digest_size) for paragraph in paragraphs]
    )
    digest_bytes = np.frombuffer(digests, np.uint8).reshape(-1, digest_size)
    high_bits = digest_bytes[:, : 2 * lanes].view("<u2")
    signs = np.unpackbits(digest_bytes[:, 2 * lanes :], axis=1)
    return (high_bits.astype(np.uint32) << 16) + 2 * signs - 1
