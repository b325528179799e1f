import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    create_df,
    generate_vocabulary,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from wakeline.llm import near_duplicates
from wakeline.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    duplicate_groups,
)
from wakeline.llm.superminhash import (
    SIGNATURE_SIZE,
    choose_rows_per_band,
    compute_signatures,
)
from wakeline.llm.texts import GOLDEN_RATIO_64, sizes_to_bounds, mix64

WORDS = generate_vocabulary(20_000)


def brute_force(texts, shingle_words, threshold):
    def get_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[n : n + shingle_words])
            for n in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    shingles, groups, min_jaccard = (
        list(map(get_shingles, texts)),
        list(range(len(texts))),
        Fraction(str(threshold)),
    )
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingles[i] & shingles[j])
        if (
            overlap
            and groups[i] != groups[j]
            and overlap >= min_jaccard * (len(shingles[i]) + len(shingles[j]) - overlap)
        ):
            pair = groups[i], groups[j]
            groups = [min(pair) if group in pair else group for group in groups]
    return [(n, len(shingles[n]), group, n == group) for n, group in enumerate(groups)]


def mutate_words(rng, words, count):
    words = list(words)
    for position in rng.sample(range(len(words)), count):
        words[position] = rng.choice(WORDS)
    return words


def test_signatures_match_reference_without_early_stopping():
    sizes = [1, 0, 2, 30, 700, 4_000]
    elements = np.random.default_rng(1).integers(0, 2**64, sum(sizes), np.uint64)
    expected = np.full((len(sizes), SIGNATURE_SIZE), 2**64 - 1, np.uint64)
    for row, element in zip(np.repeat(range(len(sizes)), sizes), elements):
        draws = mix64(
            element
            + GOLDEN_RATIO_64 * np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)
        ).tolist()
        permutation = list(range(SIGNATURE_SIZE))
        candidates = [0] * SIGNATURE_SIZE
        for rank, draw in enumerate(draws):
            swap_index = rank + ((draw & 0xFFFFFF) * (SIGNATURE_SIZE - rank) >> 24)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            candidates[permutation[rank]] = (rank << 40) + (draw >> 24)
        expected[row] = np.minimum(expected[row], np.array(candidates, np.uint64))
    assert (compute_signatures(elements, sizes_to_bounds(sizes)) == expected).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(0, 2**64, (600, 40), np.uint64)
    left, right = (
        compute_signatures(subset.ravel(), sizes_to_bounds([30] * 600))
        for subset in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / SIGNATURE_SIZE


def test_rows_per_band_increases_with_threshold():
    assert [
        choose_rows_per_band(threshold, 1e-5) for threshold in (0.01, 0.8, 0.85, 1.0)
    ] == [1, 6, 7, 256]


@pytest.mark.parametrize(
    "nearness",
    [NearDuplicateConfig(3, 0.85, block_documents=6), NearDuplicateConfig()],
    ids=["tiled", "default"],
)
def test_duplicate_groups_match_brute_force(spark, as_if_large, nearness):
    rng = random.Random(3)
    original, shared_prefix, current = (rng.choices(WORDS, k=120) for _ in range(3))
    variants = [mutate_words(rng, original, rng.randint(0, 5)) for _ in range(150)]
    boilerplate = [
        shared_prefix + rng.choices(WORDS, k=rng.randint(3, 60)) for _ in range(100)
    ]
    edit_chain = [current := mutate_words(rng, current, 2) for _ in range(60)]
    unrelated = [rng.choices(WORDS, k=rng.randint(1, 80)) for _ in range(60)]
    texts = [
        " ".join(words)
        for words in variants
        + boilerplate
        + edit_chain
        + unrelated
        + [unrelated[0]] * 180
    ]
    texts += [
        None,
        "",
        " \t\n",
        "Two\x0bWORDS",
        "two words",
        "two words too",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    rng.shuffle(texts)
    expected = brute_force(texts, nearness.shingle_words, nearness.threshold)
    assert (
        collect_sorted_tuples(duplicate_groups(documents(spark, texts), nearness))
        == expected
    )


def test_threshold_is_exact_and_applies_to_full_text(spark):
    words = [f"w{n}" for n in range(300_000)]
    texts = [
        words[:102],
        words[:87],
        words[16:102],
        words,
        words[:255_001],
        words[45_000:],
    ]
    groups_df = duplicate_groups(
        documents(spark, map(" ".join, texts)), NearDuplicateConfig(3, 0.85)
    )
    assert [
        group for _, group in collect_sorted_tuples(groups_df, "doc_id", "component_id")
    ] == [0, 0, 2, 3, 3, 5]


def test_large_group_is_deduplicated_with_bounded_tiles_and_linear_work(
    spark, monkeypatch
):
    rng = random.Random(4)
    confirm_links = near_duplicates._confirmed_links
    tile_sizes = []

    def confirm_links_spy(assignments_df, *args):
        tile_sizes.extend(
            count for _, count in assignments_df.groupBy("tile").count().collect()
        )
        return confirm_links(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", confirm_links_spy)
    original = rng.choices(WORDS, k=100)
    # Each variant is a near duplicate of the original, but rarely of another variant.
    texts = [
        " ".join(mutate_words(rng, original, 0 if n == 1_234 else 2))
        for n in range(3_000)
    ]
    assert (
        duplicate_groups(
            documents(spark, texts), NearDuplicateConfig(block_documents=100)
        )
        .filter("kept")
        .count()
        == 1
    )
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 1.1 * len(texts)


def test_near_misses_are_not_compared_with_every_member_of_large_group(
    spark, monkeypatch
):
    rng = random.Random(5)
    confirm_links = near_duplicates._confirmed_links
    assignment_counts = []

    def confirm_links_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return confirm_links(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", confirm_links_spy)
    original = rng.choices(WORDS, k=100)
    # Most variants with four edits fall just below the threshold but still share many LSH bands with the others.
    texts = [
        " ".join(mutate_words(rng, original, 4 if n % 2 else min(n, 1)))
        for n in range(2_000)
    ]
    groups_df = duplicate_groups(
        documents(spark, texts), NearDuplicateConfig(3, 0.85, block_documents=50)
    )
    assert (
        groups_df.filter("doc_id % 2 = 0 AND component_id != 0").isEmpty()
        and groups_df.filter("kept").count() > 800
    )
    assert sum(assignment_counts) < 2 * len(texts)


def test_rare_shingle_bucketing_has_no_false_negatives(spark):
    rng = random.Random(6)
    original = rng.choices(WORDS, k=90)
    slices = (original[rng.randint(0, 12) : rng.randint(78, 90)] for _ in range(300))
    texts = [" ".join(mutate_words(rng, words, rng.randint(1, 3))) for words in slices]
    # These texts have 100, 85 and 84 shingles, so the first two match exactly at the threshold.
    boundary_words = rng.sample(WORDS, 102)
    texts += map(" ".join, [boundary_words, boundary_words[:87], boundary_words[16:]])
    groups_df = duplicate_groups(
        documents(spark, texts), NearDuplicateConfig(3, 0.85, block_documents=1)
    )
    assert collect_sorted_tuples(groups_df) == brute_force(texts, 3, 0.85)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, "a"), (None, "a"), (1, "b"), (1, "b"), (2, "b"), (2, "c"), (3, "c")]
    rows += [(4, None), (4, "d"), (5, ""), (6, "")]
    docs = with_conflicting_columns(create_df(spark, rows).select("text", "doc_id"))
    groups = collect_sorted_tuples(duplicate_groups(docs), "doc_id", "component_id")
    assert [group for _, group in groups] == [None, None, 1, 1, 1, 1, 1, 4, 4, 5, 6]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, "a"),
        (None, "a"),
        (1, "b"),
        (4, "d"),
        (5, ""),
        (6, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
