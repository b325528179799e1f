"""The insults here are nonsense words, made up for the tests."""

import math
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    documents,
    create_df,
    generate_vocabulary,
    sample_zipf_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from wakeline.llm.toxicity import ToxicityModel, TrainingConfig

WORDS = generate_vocabulary(1_500)
INSULTS = ["zorblat", "quonk", "snargle"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_text_with(rng, *insertions):
    words = sample_zipf_words(rng, WORDS, rng.randint(40, 90))
    for insertion in insertions:
        words.insert(rng.randrange(len(words)), insertion)
    return " ".join(words)


def generate_example(rng, category):
    """Generate toxic text with insults (0), inflections of one stem (1) or a bigram of harmless words (2).

    Any other category produces non-toxic text.
    """
    if category == 0:
        return generate_text_with(rng, *rng.choices(INSULTS, k=3))
    if category == 1:
        return generate_text_with(rng, *(f"grumb{rng.choice(WORDS)}" for _ in range(3)))
    return generate_text_with(
        rng, *(["go hop"] * 3 if category == 2 else ["go", "hop"])
    )


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(1)
    return [generate_example(rng, n % 15) for n in range(900)]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    labels_df = create_df(
        spark, [(n, int(n % 15 < 3)) for n in range(900)], LABEL_SCHEMA
    )
    return ToxicityModel.fit(documents(spark, training_texts), labels_df)


def test_detects_toxic_words_inflections_and_phrases_in_held_out_data(spark, model):
    rng = random.Random(2)
    scores = collect_sorted_tuples(
        model.score(
            documents(spark, [generate_example(rng, n % 6) for n in range(600)])
        ),
        "doc_id",
        "toxicity",
    )
    flagged_counts = [
        sum(score >= 0.3 for doc_id, score in scores if doc_id % 6 == category)
        for category in range(6)
    ]
    assert min(flagged_counts[:3]) >= 95 and max(flagged_counts[3:]) <= 2


def test_next_word_probabilities_sum_to_one_for_both_classes(
    spark, model, training_texts
):
    vocabulary = sorted({word for text in training_texts for word in text.split()})
    columns = "doc_id", "toxic_loglik", "ordinary_loglik"
    prefix_row, *bigram_rows = collect_sorted_tuples(
        model.score(documents(spark, ["go", *(f"go {word}" for word in vocabulary)])),
        *columns,
    )
    for col_index in (1, 2):
        assert sum(
            math.exp(2 * row[col_index] - prefix_row[col_index]) for row in bigram_rows
        ) == pytest.approx(1, abs=1e-3)


def test_scores_are_length_normalized_and_cover_full_text(spark, model):
    clean_text = generate_text_with(random.Random(3)) + " "
    toxic_text = clean_text + "QUONK, “zorblat”!! "
    scored_df = model.score(
        documents(
            spark,
            [
                toxic_text,
                toxic_text * 5_000,
                clean_text * 3_000 + "quonk " * 6_000,
                clean_text * 3_000,
            ],
        )
    )
    (
        (_, single_loglik, _),
        (_, repeated_loglik, _),
        (_, _, toxic_suffix_score),
        (_, _, clean_score),
    ) = collect_sorted_tuples(scored_df, "doc_id", "toxic_loglik", "toxicity")
    assert (
        single_loglik == pytest.approx(repeated_loglik)
        and toxic_suffix_score > 0.9
        and clean_score < 0.1
    )


def test_duplicate_toxic_texts_do_not_bias_benign_words(spark, training_texts):
    passage = " ".join(generate_vocabulary(60, seed=9))
    texts = training_texts + [f"{passage} quonk quonk"] * 450
    labels_df = create_df(
        spark,
        [(n, int(n % 15 < 3 or n >= 900)) for n in range(len(texts))],
        LABEL_SCHEMA,
    )
    model = ToxicityModel.fit(
        documents(spark, texts), labels_df, TrainingConfig(max_examples=600)
    )
    assert collect_sorted_tuples(
        model.drop_toxic(documents(spark, [passage, texts[-1]]))
    ) == [(0, passage)]


def test_handles_edge_case_rows_and_conflicting_columns(spark, training_texts):
    edge_case_rows = [
        (None, "quonk"),
        (900, None),
        (901, ""),
        (902, "?!"),
        (903, "snargle"),
        (903, "snargle"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*enumerate(training_texts), *edge_case_rows])
    )
    labels = [(n, int(n % 15 < 3)) for n in range(903)] + [
        (None, 1),
        (5, None),
        (903, 0),
        (903, 1),
        (999, 1),
    ]
    model = ToxicityModel.fit(
        docs_df, with_conflicting_columns(create_df(spark, labels, LABEL_SCHEMA))
    )
    docs_df = docs_df.filter("doc_id IS NULL OR doc_id >= 900")
    scores = [
        score
        for _, score in collect_sorted_tuples(
            model.score(docs_df), "doc_id", "toxicity"
        )
    ]
    assert (
        scores[1:4] == [0, 0, 0]
        and min(scores[0], *scores[4:]) > 0.5
        and len(scores) == 6
    )
    assert model.drop_toxic(docs_df).columns == docs_df.columns
    assert (
        collect_sorted_tuples(model.drop_toxic(docs_df), "doc_id", "text")
        == edge_case_rows[1:4]
    )


@pytest.mark.parametrize(
    "texts", [[], ["only toxic examples"]], ids=["empty", "one-class"]
)
def test_nothing_is_flagged_without_both_classes(spark, texts):
    model = ToxicityModel.fit(
        documents(spark, texts), create_df(spark, [(0, 1)] * len(texts), LABEL_SCHEMA)
    )
    assert collect_sorted_tuples(
        model.score(documents(spark, [*texts, "any"])), "toxicity"
    ) == [(0.0,)] * (len(texts) + 1)
    assert model.drop_toxic(documents(spark, [])).collect() == []
