"""Tests that models behave identically after a save/load round trip."""

import pytest

from tests.llm.support import documents, collect_sorted_tuples
from wakeline.llm.corpus import read_corpus_table
from wakeline.llm.secret_scan import RandomnessModel, generate_training_samples
from wakeline.llm.toxicity import ToxicityModel


@pytest.mark.parametrize("has_labels", [True, False])
def test_loaded_toxicity_model_produces_same_scores(
    spark, corpus_dir, tmp_path, has_labels
):
    docs_df, labels_df = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    fitted_model = ToxicityModel.fit(
        docs_df, labels_df if has_labels else labels_df.limit(0)
    )
    fitted_model.save(spark, str(tmp_path))
    expected, actual = (
        collect_sorted_tuples(
            model.score(docs_df),
            "doc_id",
            "toxic_loglik",
            "ordinary_loglik",
            "toxicity",
        )
        for model in (fitted_model, ToxicityModel.load(spark, str(tmp_path)))
    )
    assert actual == expected
    assert any(toxicity > 0.5 for *_, toxicity in actual) == has_labels


def test_randomness_model_round_trips_and_rejects_overwrite(spark, tmp_path):
    fitted_model = RandomnessModel.fit(
        generate_training_samples(
            documents(spark, ["some plain words to name things with"])
        )
    )
    fitted_model.save(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        RandomnessModel((0.0,)).save(spark, str(tmp_path))
    assert (
        any(fitted_model.log_ratios)
        and RandomnessModel.load(spark, str(tmp_path)) == fitted_model
    )
