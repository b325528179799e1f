"""The insult and the token here are made up for the tests."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.support import (
    create_df,
    generate_vocabulary,
    sample_zipf_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from wakeline.plans.scratch import materialize

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SECRET = 'token = "Zx8Qp2LmV7tR4nKc9WbY"'


def write_corpus(spark, output_dir, rows, labels):
    docs = create_df(
        spark,
        [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in rows
        ],
        DOCUMENT_SCHEMA,
    )
    with_conflicting_columns(docs).write.parquet(str(output_dir / "documents.parquet"))
    create_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = generate_vocabulary(2_000)
    texts = [" ".join(sample_zipf_words(rng, words, 120)) for _ in range(300)]
    texts[::10] = [text.replace(" ", " quonk ", 3) for text in texts[::10]]
    texts[251], texts[252], texts[253] = (
        texts[1],
        f"{texts[2]} and so on",
        f"{texts[253]} {SECRET}",
    )
    texts[254], texts[255], texts[256] = (
        None,
        "",
        " ".join(sample_zipf_words(rng, words, 30_000)),
    )
    return texts


def test_each_stage_applies_its_transform_and_preserves_other_data(
    spark, tmp_path, texts, tokenizer
):
    rows = [(None, "a text without an id"), *enumerate(texts), (3, texts[3])]
    sf_dir = write_corpus(
        spark, tmp_path, rows, [(n, int(n % 10 == 0)) for n in range(200)]
    )
    docs = source_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source_df.dtypes
        docs = results[name] = materialize(stage(spark, docs, sf_dir), name)

    non_toxic_ids = [n for n in range(300) if n % 10]
    assert collect_sorted_tuples(results["toxicity"], "doc_id") == [
        (n,) for n in [None, *sorted([*non_toxic_ids, 3])]
    ]
    deduped_rows = [
        rows[0],
        *((n, texts[n]) for n in non_toxic_ids if n not in (251, 252)),
    ]
    assert (
        collect_sorted_tuples(results["near_duplicates"], "doc_id", "text")
        == deduped_rows
    )
    masked_rows = [
        (n, text and text.replace(SECRET, 'token = "[SECRET]"'))
        for n, text in deduped_rows
    ]
    assert collect_sorted_tuples(results["secrets"], "doc_id", "text") == masked_rows
    assert results["secrets"].filter("NOT n_chars <=> length(text)").isEmpty()
    token_counts_df = results["packing"].groupBy("doc_id").sum("n_tokens")
    assert collect_sorted_tuples(token_counts_df) == collect_sorted_tuples(
        tokenizer.count(results["secrets"]), "doc_id", "n_tokens"
    )


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    batches_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert "batch_id" in batches_df.columns and batches_df.isEmpty()


def test_run_retains_only_masked_documents_and_batch_plan(spark, tmp_path, texts):
    sf_dir = write_corpus(
        spark,
        tmp_path,
        [(1, texts[253]), (2, f"{texts[253]} again"), (3, texts[1])],
        [],
    )
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(scratch_dir.glob("*/*"))
    assert collect_sorted_tuples(corpus_pipeline.run(spark, sf_dir), "doc_id") == [
        (1,),
        (3,),
    ]
    plan_path, masked_path = sorted(set(scratch_dir.glob("*/*")) - existing_paths)
    assert plan_path.name.startswith("packing-")
    assert collect_sorted_tuples(
        spark.read.parquet(str(masked_path)).filter("contains(text, '[SECRET]')"),
        "doc_id",
    ) == [(1,)]
