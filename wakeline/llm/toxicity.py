"""Toxicity scoring with two class-conditional Kneser-Ney language models.

A toxic and an ordinary model each predict a word from the previous one, backing off from bigram to unigram, then to
the stem, and finally to counts shared by both classes. All counts are Kneser-Ney continuation counts: the number of
distinct contexts in which a term occurs. Duplicate documents and boilerplate therefore count only once.

A term keeps class-specific discounted counts only if it is *discriminative*: several times as frequent in toxic text,
with statistical significance. All other terms, including all rare ones, pass their full counts to the next backoff
level and are smoothed the same way in both models. Otherwise, noise from thousands of rare words would outweigh a few
insults. Since only toxic terms can be discriminative, no choice of harmless words offsets abuse more than any other.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.sql import named_columns
from wakeline.llm.corpus import materialize_doc_ids, load_model, save_model
from wakeline.llm.texts import (
    GOLDEN_RATIO_64,
    ALNUM_CLASSES,
    Words,
    folded,
    map_texts,
    lag_within_segments,
    segment_sums,
    iter_slices,
    sanitize_text,
)
from wakeline.plans.groups import first_per_group, join_totals
from wakeline.plans.scratch import materialize, scratch_scope

_CLASSES = ["toxic", "ordinary"]

# The upper 32 bits of a word's 64-bit id hold the hash of its stem.
_STEM_MASK = np.int64(-1 << 32)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the language models.

    Attributes:
        max_examples: Maximum number of labelled documents per class, sampled by a hash of their ids.
        max_entries: Maximum number of words, and separately of bigrams, in the models. Bounds the broadcast size.
        discount: Count that each discriminative term passes to the next backoff level.
        stem_bytes: Length in bytes of the word prefix used as its stem.
        min_ratio: Minimum toxic-to-ordinary frequency ratio for a term to be discriminative.
        min_evidence: Number of standard errors by which a term's counts must exceed ``min_ratio``.
    """

    max_examples: int = 10_000
    max_entries: int = 500_000
    discount: float = 0.75
    stem_bytes: int = 5
    min_ratio: float = 3.0
    min_evidence: float = 3.0

    def evidence(self, toxic_count, ordinary_count, toxic_total, ordinary_total):
        """Return the z-score of a Poisson rate ratio against ``min_ratio``. Accepts scalars, arrays or columns."""
        odds = self.min_ratio * (toxic_total + 1) / (ordinary_total + 1)
        return (
            2
            * ((toxic_count + 0.375) ** 0.5 - (odds * (ordinary_count + 0.375)) ** 0.5)
            / (1 + odds) ** 0.5
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models, plus the logistic calibration that maps their log-likelihood ratio to a probability."""

    tables: Broadcast
    slope: float = 0.0
    intercept: float = -np.inf

    @classmethod
    @scratch_scope()
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the full text of the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

        Label rows with a null are ignored. A ``doc_id`` with conflicting labels is treated as toxic. Documents are
        deduplicated by ``doc_id``, keeping the text that sorts first. If either class has no examples, every score is
        0. Intermediate copies of the examples are deleted after training.
        """
        labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").where(
            "doc_id IS NOT NULL AND toxic IN (0, 1)"
        )
        labels = materialize(
            labels.groupBy("doc_id").agg(*named_columns(is_toxic="max(toxic) = 1")),
            "labels",
        )
        examples = materialize(
            _sample_training_examples(docs, labels, config.max_examples), "examples"
        )
        bigrams = materialize(
            _count_continuations(examples, config.stem_bytes), "continuations"
        )
        uncalibrated = cls(
            docs.sparkSession.sparkContext.broadcast(
                _build_backoff_tables(bigrams, config)
            )
        )

        log_ratios = examples.select(
            "is_toxic", uncalibrated._log_likelihoods().alias("mean")
        )
        log_ratios = (
            log_ratios.selectExpr("is_toxic", "mean.toxic - mean.ordinary AS gap")
            .toArrow()
            .drop_null()
        )
        is_toxic = log_ratios["is_toxic"].to_numpy()
        if is_toxic.all() or not is_toxic.any():
            return uncalibrated
        toxic_prior = labels.selectExpr("avg(int(is_toxic))").first()[0]
        return cls(
            uncalibrated.tables,
            *_fit_platt_scaling(log_ratios["gap"].to_numpy(), is_toxic, toxic_prior),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model from a directory. Its scores are identical to the original's."""
        payload = load_model(spark, path)
        frames = {
            name: pd.DataFrame(
                frame["data"],
                pd.Index(frame["index"], np.int64),
                frame["columns"],
                np.float64,
            )
            for name, frame in payload["frames"].items()
        }
        return cls(
            spark.sparkContext.broadcast(frames | payload["constants"]),
            *payload["curve"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a directory with no existing model, so later crawls can be scored consistently without labels."""
        tables = self.tables.value
        frames = {
            name: table.to_dict("split")
            for name, table in tables.items()
            if isinstance(table, pd.DataFrame)
        }
        constants = {
            name: np.asarray(value).tolist()
            for name, value in tables.items()
            if name not in frames
        }
        save_model(
            spark,
            path,
            {
                "frames": frames,
                "constants": constants,
                "curve": [self.slope, self.intercept],
            },
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``toxic_loglik`` and ``ordinary_loglik``, in nats per word, and ``toxicity``, from 0 to 1.

        Scores depend only on the full ``text``. Null texts and texts with no words get null likelihoods and toxicity 0.
        All rows, including duplicates, and all other columns are kept. Existing columns with these names are replaced.
        """
        logliks = self._log_likelihoods()
        return docs.withColumns(
            {
                **{f"{c}_loglik": logliks[c] for c in _CLASSES},
                "toxicity": self._toxicity(logliks),
            }
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows with toxicity below ``threshold``, leaving their columns unchanged."""
        return docs.where(self._toxicity(self._log_likelihoods()) < threshold)

    def _log_likelihoods(self) -> Column:
        tables = self.tables
        return map_texts(
            "text",
            lambda texts: _compute_mean_log_probs(texts, **tables.value),
            "toxic double, ordinary double",
        )

    def _toxicity(self, logliks: Column) -> Column:
        log_odds = (
            self.slope * (logliks["toxic"] - logliks["ordinary"]) + self.intercept
        )
        return F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sort_keys = F.xxhash64("doc_id"), "doc_id"
    toxic, ordinary = (
        labels.where(condition).orderBy(*sort_keys).limit(max_examples)
        for condition in ("is_toxic", "NOT is_toxic")
    )
    sampled_labels = materialize(toxic.union(ordinary), "picked-labels")
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        materialize_doc_ids(sampled_labels), "doc_id", "left_semi"
    )
    return (
        first_per_group(texts, ["doc_id"], ["text"])
        .join(sampled_labels, "doc_id")
        .select("is_toxic", "text")
    )


def _compute_word_ids(
    texts: pa.Array, stem_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(folded(texts), ALNUM_CLASSES)
    stem_hashes, word_hashes = (
        words.hashes(length).view(np.int64) for length in (stem_bytes, None)
    )
    return (stem_hashes & _STEM_MASK) | (word_hashes & ~_STEM_MASK), words.bounds


def _compute_bigram_ids(context_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return context_ids * GOLDEN_RATIO_64.view(np.int64) + word_ids


def _count_continuations(examples: DataFrame, stem_bytes: int) -> DataFrame:
    """Count the distinct words preceding each (``context``, ``word``) bigram, per class."""

    def extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            word_ids, bounds = _compute_word_ids(chunk["text"], stem_bytes)
            context_ids = lag_within_segments(word_ids, bounds)
            is_toxic = np.repeat(
                chunk["is_toxic"].to_numpy(zero_copy_only=False), np.diff(bounds)
            )
            preceding_ids = lag_within_segments(context_ids, bounds).astype(np.int32)
            yield pa.record_batch(
                {
                    "before": preceding_ids,
                    "context": context_ids,
                    "word": word_ids,
                    "is_toxic": is_toxic,
                }
            )

    trigrams = examples.mapInArrow(
        extract_trigrams, "before int, context bigint, word bigint, is_toxic boolean"
    ).distinct()
    return trigrams.groupBy("context", "word").agg(
        *named_columns(toxic="count_if(is_toxic)", ordinary="count_if(NOT is_toxic)")
    )


def _build_backoff_tables(bigrams: DataFrame, config: TrainingConfig) -> dict:
    """Build the ``_compute_mean_log_probs`` kwargs. Each level keeps discriminative counts and backs off the rest."""
    selected_bigrams = _select_discriminative_bigrams(bigrams, config)
    counts = _collect_word_counts(bigrams, config)
    discounted = selected_bigrams[_CLASSES].sub(config.discount).clip(lower=0)
    pair_shares = (
        discounted
        / selected_bigrams[["toxic_total", "ordinary_total"]].clip(lower=1).to_numpy()
    )
    counts -= (
        discounted.groupby(selected_bigrams["word"])
        .sum()
        .reindex(counts.index, fill_value=0)
    )

    word_shares, counts = _discount_counts(counts, config)
    stem_counts = counts.groupby(counts.index.to_numpy() & _STEM_MASK).sum()
    stem_shares, stem_residuals = _discount_counts(stem_counts, config)

    # A stem's probability mass is split among its words by their shared counts. Unseen words get a count of 1.
    base_weight = (
        (1 - word_shares.sum())
        * (1 - stem_shares.sum())
        / (stem_residuals.to_numpy().sum() + 1)
    )
    stem_probs = stem_shares * (1 - word_shares.sum())
    stem_probs += np.outer(
        stem_residuals.loc[stem_probs.index].sum(axis=1), base_weight
    )
    return {
        "stem_bytes": config.stem_bytes,
        "pair_shares": pair_shares.set_axis(
            _compute_bigram_ids(*selected_bigrams[["context", "word"]].to_numpy().T)
        ),
        "context_weights": 1 - pair_shares.groupby(selected_bigrams["context"]).sum(),
        "word_shares": word_shares,
        "stem_weights": stem_probs.div(
            stem_counts.loc[stem_probs.index].sum(axis=1), axis=0
        ),
        "other_stem_weight": base_weight.to_numpy(),
        "shared_counts": counts.sum(axis=1).to_frame(),
    }


def _select_discriminative_bigrams(
    bigrams: DataFrame, config: TrainingConfig
) -> pd.DataFrame:
    totals = bigrams.groupBy("context").agg(
        *named_columns(toxic_total="sum(toxic)", ordinary_total="sum(ordinary)")
    )
    # Filter before the join: below this toxic count, a bigram cannot be discriminative regardless of the totals.
    candidates = join_totals(
        bigrams.where(bigrams["toxic"] >= config.min_evidence**2 / 4 - 0.375),
        totals,
        ["context"],
    )
    z_score = config.evidence(
        *(candidates[name] for name in (*_CLASSES, "toxic_total", "ordinary_total"))
    )
    discriminative = candidates.where(z_score >= config.min_evidence).orderBy(
        z_score.desc(), "context", "word"
    )
    return discriminative.limit(config.max_entries).toArrow().to_pandas()


def _collect_word_counts(bigrams: DataFrame, config: TrainingConfig) -> pd.DataFrame:
    word_counts = bigrams.groupBy("word").agg(
        *named_columns(toxic="double(sum(toxic))", ordinary="double(sum(ordinary))")
    )
    top_words = word_counts.orderBy(F.expr("-(toxic + ordinary)"), "word").limit(
        config.max_entries
    )
    return top_words.toArrow().to_pandas().set_index("word")


def _discount_counts(
    counts: pd.DataFrame, config: TrainingConfig
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return discounted per-class probabilities for discriminative rows, and residual backoff counts for all rows."""
    totals = counts.sum()
    discriminative = counts[
        config.evidence(counts["toxic"], counts["ordinary"], *totals)
        >= config.min_evidence
    ]
    discounted = discriminative.sub(config.discount).clip(lower=0)
    return discounted / totals.clip(lower=1), counts - discounted.reindex(
        counts.index, fill_value=0
    )


def _compute_mean_log_probs(
    texts: pa.Array,
    stem_bytes: int,
    pair_shares: pd.DataFrame,
    context_weights: pd.DataFrame,
    word_shares: pd.DataFrame,
    stem_weights: pd.DataFrame,
    other_stem_weight: np.ndarray,
    shared_counts: pd.DataFrame,
) -> pa.StructArray:
    """Compute each text's mean log-probability per word under both models."""

    def get_or_default(
        table: pd.DataFrame, keys: np.ndarray, default: np.ndarray | float
    ) -> np.ndarray:
        rows = np.vstack([table.to_numpy(), np.broadcast_to(default, table.shape[1])])
        return rows.take(table.index.get_indexer(keys), axis=0)

    word_ids, bounds = _compute_word_ids(texts, stem_bytes)
    context_ids = lag_within_segments(word_ids, bounds)
    probs = get_or_default(
        stem_weights, word_ids & _STEM_MASK, other_stem_weight
    ) * get_or_default(shared_counts, word_ids, 1.0)
    probs += get_or_default(word_shares, word_ids, 0.0)
    probs *= get_or_default(context_weights, context_ids, 1.0)
    probs += get_or_default(
        pair_shares, _compute_bigram_ids(context_ids, word_ids), 0.0
    )
    lengths = np.diff(bounds)
    means = segment_sums(np.log(probs), bounds).T / np.maximum(lengths, 1)
    return pa.StructArray.from_arrays(
        [pa.array(mean, mask=lengths == 0) for mean in means], _CLASSES
    )


def _fit_platt_scaling(
    log_ratios: np.ndarray, is_toxic: np.ndarray, toxic_prior: float
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, reweighting the sample to the class priors of the full label set."""
    n_toxic = is_toxic.sum()
    n_ordinary = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    weights = np.where(is_toxic, toxic_prior / n_toxic, (1 - toxic_prior) / n_ordinary)
    features = np.stack([log_ratios, np.ones_like(log_ratios)], axis=1)

    def loss(coefs: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    coefs = np.zeros(2)
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        hessian = features.T * (weights * probs * (1 - probs)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (weights * (targets - probs)))[0]
        coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=loss)
    return float(coefs[0]), float(coefs[1])
