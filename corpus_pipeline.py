"""Prepare training batches from a raw corpus: filter toxic documents, deduplicate, mask secrets, and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
corpus directory. Every stage except the last preserves the input columns. All stages accept an empty
DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.corpus import read_corpus_table
from wakeline.llm.length_buckets import plan_batches
from wakeline.llm.near_duplicates import drop_near_duplicates
from wakeline.llm.prefix_bpe import Tokenizer
from wakeline.llm.secret_scan import (
    RandomnessModel,
    generate_training_samples,
    redact_secrets,
)
from wakeline.llm.toxicity import ToxicityModel
from wakeline.plans.scratch import materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop every document that scores 0.3 or higher.

    Documents whose text is null or has no words are kept. Nothing is dropped unless the labels contain both classes.
    """
    return ToxicityModel.fit(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Exact duplicate rows are reduced to one. Rows with no words or a null ID are never matched and are kept.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask detected secrets and update ``n_chars``. No rows are dropped, and rows without text are unchanged."""
    masked_df = redact_secrets(
        docs, RandomnessModel.fit(generate_training_samples(docs))
    )
    return masked_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and batch them by length. Documents with no tokens get a row but no batch assignment."""
    return plan_batches(Tokenizer.load(spark).count(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output, and return the batch plan.

    The plan and the masked documents it references remain in scratch space. Outputs of earlier stages still contain
    secrets and are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (packing_name, packing_stage) = STAGES
    with scratch_scope():
        for stage_number, (name, stage) in enumerate(cleaning_stages, 1):
            docs = materialize(
                stage(spark, docs, sf_dir),
                name,
                is_result=stage_number == len(cleaning_stages),
            )
    with scratch_scope():
        return materialize(
            packing_stage(spark, docs, sf_dir), packing_name, is_result=True
        )
