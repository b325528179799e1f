import hashlib
import struct

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    create_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from wakeline.llm.multiset_hash import (
    LANES,
    aggregate_fingerprints,
    fingerprint,
    estimate_dice_similarity,
    to_hex,
    updated,
    with_fingerprints,
)


def brute_force(text, lanes=LANES):
    sums = [0] * lanes
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.shake_128(paragraph.encode()).digest(3 * lanes)
        for lane, high_bits in enumerate(struct.unpack_from(f"<{lanes}H", digest)):
            is_positive = digest[2 * lanes + lane // 8] & 128 >> lane % 8
            sums[lane] = (
                sums[lane] + (high_bits << 16) + (1 if is_positive else -1)
            ) % 2**32
    return sums


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprints_match_brute_force_on_edge_cases(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, "é\n😀\né"),
        (4, "é\n😀\né"),
    ]
    rows += [(5, lines(range(9_000))), (6, "after a long text"), (7, "x" * 3_000_000)]
    docs = with_conflicting_columns(create_df(spark, rows).coalesce(1))
    result_df = with_fingerprints(docs)
    assert result_df.columns == docs.columns
    assert collect_sorted_tuples(result_df, "doc_id", "fingerprint") == [
        (doc_id, brute_force(text)) for doc_id, text in rows
    ]
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_fingerprint_depends_on_content_and_counts_but_not_order(spark):
    texts = [
        "a\nb\nc",
        "c\n\na\nb\n",
        "a\nb\nc\nc",
        "a\nb\nC",
        "ab\nc",
        "a\nb\nc" + "\nc" * 65_536,
    ]
    digests = [
        digest
        for _, digest in collect_sorted_tuples(
            documents(spark, texts), "doc_id", to_hex(fingerprint("text", lanes=16))
        )
    ]
    assert (
        digests[0]
        == digests[1]
        == "".join(f"{lane:08x}" for lane in brute_force(texts[0], 16))
    )
    assert len(set(digests)) == len(texts) - 1


def test_incremental_update_matches_fingerprint_of_edited_text(spark):
    edits = [
        ("a\nb\nb\nc", "b\nc", "d", "d\na\nb"),
        ("a", "a", None, ""),
        (None, "", "x\ny", "y\nx"),
    ]
    df = create_df(
        spark, edits, "text string, removed string, inserted string, edited string"
    )
    updated_col = updated(*map(fingerprint, ("text", "removed", "inserted")))
    assert collect_sorted_tuples(df, "edited", updated_col) == sorted(
        (edit[-1], brute_force(edit[-1])) for edit in edits
    )


def test_aggregate_fingerprint_matches_fingerprint_of_all_paragraphs(spark):
    rows = [("x", lines(range(n, 60, 20))) for n in range(20)] + [
        (None, lines(range(59, -1, -1))),
        (None, None),
    ]
    docs = create_df(spark, rows, "source string, text string")
    assert collect_sorted_tuples(aggregate_fingerprints(docs, ["source"])) == [
        (key, brute_force(lines(range(60)))) for key in (None, "x")
    ]
    assert aggregate_fingerprints(docs.limit(0)).first().fingerprint == [0] * LANES


def test_dice_similarity_estimates_paragraph_overlap(spark):
    pairs = [
        (lines(range(40)), lines(range(shift, 40 + shift))) for shift in (0, 4, 20, 40)
    ] + [("", None), ("", "a")]
    df = create_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, one string, other string",
    )
    estimates = [
        value
        for _, value in collect_sorted_tuples(
            df,
            "n",
            estimate_dice_similarity(
                fingerprint("one", 1_024), fingerprint("other", 1_024)
            ),
        )
    ]
    assert estimates == pytest.approx([1, 0.9, 0.5, 0, 1, 0], abs=0.08)
    assert estimates[0] == 1 and min(estimates) == 0
