import math
import random
import re
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    create_df,
    generate_vocabulary,
    sample_zipf_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from wakeline.llm import cross_entropy
from wakeline.llm.cross_entropy import MatchedModels
from wakeline.llm.texts import NON_WHITESPACE_CLASSES, Words


def tokens(text):
    return re.findall(r"[a-z0-9]+|[^a-z0-9\s]+", (text or "").lower())


def get_fold(text):
    return (
        int(
            Words.of(pa.array([" ".join(tokens(text))]), NON_WHITESPACE_CLASSES)
            .hashes()
            .sum()
        )
        % 2
    )


def brute_force_losses(target, corpus, texts, min_count, discount=0.7):
    counts = Counter(token for text in target for token in tokens(text))
    vocabulary = {word for word, count in counts.items() if count >= min_count}

    def get_bigrams(text):
        words = [
            "<edge>",
            *(token if token in vocabulary else "<unknown>" for token in tokens(text)),
            "<edge>",
        ]
        return list(zip(words, words[1:]))

    def fit_model(held_out_fold):
        bigrams = Counter(
            pair
            for text in corpus
            if get_fold(text) != held_out_fold
            for pair in get_bigrams(text)
        )
        unigrams = Counter(word for _, word in bigrams.elements())
        successor_counts = Counter(context for context, _ in bigrams)
        total = bigrams.total()

        def get_probability(context, word):
            unigram_prob = (unigrams[word] + 0.5) / (
                total + 0.5 * (len(vocabulary) + 2)
            )
            discounted = max(bigrams[context, word] - discount, 0)
            return (
                (discounted + discount * successor_counts[context] * unigram_prob)
                / unigrams[context]
                if unigrams[context]
                else unigram_prob
            )

        return get_probability

    def compute_loss(text, model):
        return -sum(math.log(model(*pair)) for pair in get_bigrams(text)) / len(
            get_bigrams(text)
        )

    models = [fit_model(0), fit_model(1)]
    return [compute_loss(text, models[get_fold(text)]) for text in texts]


def generate_texts(words, count, seed):
    rng = random.Random(seed)
    return [
        " ".join(sample_zipf_words(rng, words, rng.randint(5, 60))).capitalize() + "?!"
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "frequent_share, frequent_words",
    [(0.0, 1_000), (0.001, 30), (2.0, 0)],
    ids=["all-broadcast", "mixed", "all-joined"],
)
def test_losses_match_brute_force(
    spark, as_if_large, monkeypatch, frequent_share, frequent_words
):
    monkeypatch.setattr(cross_entropy, "FREQUENT_PAIR_SHARE", frequent_share)
    monkeypatch.setattr(cross_entropy, "FREQUENT_WORDS", frequent_words)
    # A filter this small yields many false positives, treating out-of-vocabulary words as rare words.
    monkeypatch.setattr(cross_entropy, "_FILTER_BITS", 128)
    words = generate_vocabulary(150)
    target = generate_texts(words, 60, seed=1)
    out_of_domain = generate_texts(words[::-1], 120, seed=2)
    background = [*target[:20], *out_of_domain, *[out_of_domain[0]] * 70, None]
    texts = [
        *generate_texts(words, 20, seed=3),
        *out_of_domain[:20],
        None,
        "",
        " \n",
        "never seen",
        " ".join(words) * 300,
    ]
    min_count = math.ceil(0.002 * sum(len(tokens(text)) for text in target))

    models = MatchedModels.fit(
        documents(spark, target), documents(spark, background), min_count
    )
    assert len(models.vocabulary.lookup.value["frequent"]) <= frequent_words
    _, lengths, target_losses, background_losses, differences = zip(
        *collect_sorted_tuples(models.score(documents(spark, texts)))
    )
    assert list(lengths) == [len(tokens(text)) + 1 for text in texts]
    assert target_losses == pytest.approx(
        brute_force_losses(target, target, texts, min_count), abs=2e-6
    )
    assert background_losses == pytest.approx(
        brute_force_losses(target, background, texts, min_count), abs=2e-6
    )
    assert max(differences[:20]) < 0 < min(differences[20:40])


def test_words_seen_twice_remain_in_vocabulary_for_large_target(spark):
    target = [
        *(f"common filler {i} " * 10_000 for i in range(10)),
        "seldom seen",
        "seen seldom once",
    ]
    background = [*target, *(f"junk{i} trash{i}" for i in range(50))]
    texts = ["seldom seen", "junk1 trash2", "once common"]

    models = MatchedModels.fit(documents(spark, target), documents(spark, background))
    _, _, target_losses, background_losses, differences = zip(
        *collect_sorted_tuples(models.score(documents(spark, texts)))
    )
    assert target_losses == pytest.approx(
        brute_force_losses(target, target, texts, 2), abs=2e-6
    )
    assert background_losses == pytest.approx(
        brute_force_losses(target, background, texts, 2), abs=2e-6
    )
    assert differences[0] < differences[1]


def test_counting_peak_memory_stays_close_to_buffer_size():
    rng = np.random.default_rng(1)
    texts = [pa.array(["text"])] * 50
    token_count = 0
    batches = cross_entropy._count(
        texts, lambda _: (rng.integers(0, 2**40, 100_000), None), 2**32
    )
    tracemalloc.start()
    try:
        for runs in batches:
            token_count += cross_entropy._unpack_counts(pa.table(runs))[1].sum()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        token_count == 5_000_000
        and peak_bytes < 1.5 * 8 * cross_entropy._COUNTED_TOKENS
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('word ', 20000) || id AS text"
    )
    (max_bytes,) = max(
        cross_entropy._stored(
            texts_df.mapInArrow(get_batch_sizes, "size bigint"), "sizes"
        ).collect()
    )
    assert max_bytes < 2_000_000


def test_scores_are_independent_of_buffer_and_bucket_sizes(spark, monkeypatch):
    target, background = (
        documents(spark, generate_texts(generate_vocabulary(150), 80, seed))
        for seed in (4, 5)
    )
    expected = collect_sorted_tuples(
        MatchedModels.fit(target, background).score(background)
    )
    for name, size in {
        "_COUNTED_TOKENS": 500,
        "_SENT_TOKENS": 70,
        "_RUN_KEYS": 5,
        "_BUCKET_BYTES": 3_000,
    }.items():
        monkeypatch.setattr(cross_entropy, name, size)
    assert (
        collect_sorted_tuples(MatchedModels.fit(target, background).score(background))
        == expected
    )


def count_shuffled_rows(plan):
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_rare_pairs_are_not_stored_or_shuffled_as_individual_rows(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(cross_entropy, "FREQUENT_PAIR_SHARE", 2.0)
    rng = random.Random(6)
    words = generate_vocabulary(300)
    texts = [" ".join(rng.choices(words, k=2_000)) for _ in range(30)]
    docs = documents(spark, texts)
    models = MatchedModels.fit(documents(spark, texts[:10]), docs)

    # Disable materialization so that a single plan contains every scoring shuffle.
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(cross_entropy, "_stored", lambda df, *_, **__: df)
    scores_df = models.score(docs)
    _, _, target_losses, background_losses, _ = zip(*collect_sorted_tuples(scores_df))
    assert target_losses == pytest.approx(
        brute_force_losses(texts[:10], texts[:10], texts, 2), abs=2e-6
    )
    assert background_losses == pytest.approx(
        brute_force_losses(texts[:10], texts, texts, 2), abs=2e-6
    )
    assert (
        0 < count_shuffled_rows(scores_df._jdf.queryExecution().executedPlan()) < 6_000
    )
    assert models.gains.count() < 6_000


def test_rare_pair_gains_count_every_occurrence_for_any_doc_id(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    n_repeats = cross_entropy._PAIR_BUFFER_SIZE + 1
    known_pairs = np.arange(0, 40, 2)
    n_buckets = 31
    pairs_by_doc = {
        "copied": [4] * n_repeats,
        None: range(300),
        "unseen": [1, 999],
        "empty": [],
    }
    rows = [
        (doc_id, len(pairs), np.array(pairs, np.int64).tobytes())
        for doc_id, pairs in pairs_by_doc.items()
    ]
    partial_scores_df = create_df(
        spark, rows, "doc_id string, n_tokens bigint, rare_pairs binary"
    )
    columns = {
        "pair": known_pairs,
        "target_gain": np.ones_like(known_pairs),
        "background_gain": known_pairs,
    }
    gains_df = spark.createDataFrame(
        cross_entropy._build_rows_and_runs(
            columns, known_pairs < 0, cross_entropy._GAIN_ENTRY_DTYPE, n_buckets
        )
    )

    totals_df = (
        cross_entropy._compute_rare_pair_gains(partial_scores_df, gains_df, n_buckets)
        .groupBy("doc_id")
        .sum("target", "background")
    )
    assert collect_sorted_tuples(totals_df) == [
        (None, -20, -380),
        ("copied", -n_repeats, -4 * n_repeats),
    ]


def test_rows_with_same_id_are_scored_as_one_document(spark):
    docs = with_conflicting_columns(
        create_df(
            spark, [(1, "a b a"), (1, "a b a"), (2, "a b a"), (None, "b"), (None, None)]
        )
    )
    scores = collect_sorted_tuples(MatchedModels.fit(docs, docs).score(docs))
    assert [row[:2] for row in scores] == [(None, 3), (1, 8), (2, 4)]
    assert scores[1][2:] == scores[2][2:] and all(row[-1] == 0 for row in scores)


def test_empty_corpora_produce_uniform_models(spark):
    empty_df = documents(spark, [])
    models = MatchedModels.fit(empty_df, empty_df)
    (score,) = collect_sorted_tuples(models.score(documents(spark, ["any text"])))
    assert score == pytest.approx((0, 3, math.log(2), math.log(2), 0))
    assert models.score(empty_df).collect() == []


def test_scratch_space_retains_only_models_and_scores(spark):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    docs = documents(spark, ["a b a", "b c"])
    existing_paths = set(scratch_dir.glob("*/*"))
    MatchedModels.fit(docs, docs).score(docs)
    retained = sorted(
        path.name.rpartition("-")[0]
        for path in set(scratch_dir.glob("*/*")) - existing_paths
    )
    assert retained == ["gains", "rare-words", "scores", "word-losses"]
