"""Score documents by cross-entropy difference (Moore and Lewis, "Intelligent Selection of Language Model Training
Data", 2010).

Bigram models with absolute discounting are trained on a target and a background corpus. Both use the same tokenization,
n-gram order, smoothing and vocabulary, so any difference in loss comes from their counts alone.

A model is biased toward its training data, which would dominate the difference. Both models are therefore cross-fitted:
a hash of its tokens assigns each text and all its duplicates to one of two folds, and the other fold's counts score it.

The vocabulary, word statistics and bigram (word pair) table grow with the corpora and stay distributed. A token's loss
is its unigram backoff loss, which needs only word statistics, minus a *gain* if its pair was seen in training. Frequent
words and pairs are broadcast and the rest are joined, so the joins have no hot keys. Whether a word or pair is
broadcast or joined does not affect scores beyond rounding.

Most pairs are rare pairs of two frequent words. One row per pair would dominate the cost of the job, so they are
stored, shuffled and joined as packed binary *runs*. Pairs with a rare word get one row each, to be joined on that word.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wakeline.functions.sql import named_columns
from wakeline.llm.corpus import with_shuffled_rank
from wakeline.llm.texts import (
    ALNUM_PUNCTUATION_CLASSES,
    SLICE_BYTES,
    Words,
    folded,
    to_list_array,
    map_texts,
    lag_within_segments,
    segment_sums,
    iter_slices,
    sanitize_text,
)
from wakeline.plans.scratch import materialize, scratch_scope
from wakeline.session import (
    limit_arrow_batch_bytes,
    get_parallelism,
    enable_shuffle_cleanup,
)

_MODELS = ("target", "background")
_GAIN_COLUMNS = ("target_gain", "background_gain")
_NUM_FOLDS = 2

# Each word has consecutive IDs, one per fold. The first two words are reserved for the text boundary (start and end)
# and for out-of-vocabulary tokens.
_BOUNDARY = 0
_UNKNOWN = _NUM_FOLDS
_FIRST_WORD = 2 * _NUM_FOLDS

# Losses are stored as integer millionths of a nat, so sums do not depend on aggregation order.
_UNITS_PER_NAT = 1_000_000

# Maximum number of words to broadcast. The rest of the vocabulary is joined.
FREQUENT_WORDS = 250_000

# Pairs with at least this share of all tokens are broadcast, which caps the broadcast at 4,000,000 pairs.
FREQUENT_PAIR_SHARE = 2.5e-7

# Size of the single-hash Bloom filter of rare words. A token whose bit is unset is unknown and skips the join.
_FILTER_BITS = 1 << 26

# Tokens a task buffers before counting, and the minimum count within a buffer that makes a word a hot key.
_COUNTED_TOKENS = 4_000_000
_HOT_COUNT = 16

# Tasks emit pair counts as packed runs. These set the maximum keys per run and the tokens packed per output batch.
_RUN_KEYS = 256
_SENT_TOKENS = 1 << 17
_RUN_ENTRY_DTYPE = np.dtype([("key", "<i8"), ("count", "<i4")])

# Run entry layouts for aggregated counts and for the gains computed from them.
_TOTAL_ENTRY_DTYPE = np.dtype([(name, "<i8") for name in ("pair", *_MODELS)])
_GAIN_ENTRY_DTYPE = np.dtype(
    [("pair", "<i8"), *((name, "<i4") for name in _GAIN_COLUMNS)]
)

# Number of rare pairs a task buffers before emitting them for the gain lookup.
_PAIR_BUFFER_SIZE = 500_000

# Pairs are aggregated in buckets, one per this many bytes of text. The byte count is an upper bound on the token count.
_BUCKET_BYTES = 2_000_000

# Pairs are shuffled in sequential passes, so only one pass's shuffle files are on disk at a time.
_NUM_PASSES = 3

# A pair is unresolved (``open_pairs``) while either word may be rare. That word has the unknown ID and keeps its hash.
_UNRESOLVED_PAIR_SCHEMA = "key bigint, context_hash bigint, word_hash bigint"
_RUN_SCHEMA = "bucket bigint, run binary"
_COUNTS_SCHEMA = f"key bigint, count bigint, {_RUN_SCHEMA}, open_pairs array<struct<{_UNRESOLVED_PAIR_SCHEMA}>>"
_LOSSES_SCHEMA = "n_tokens bigint, target bigint, background bigint, rare_pairs binary"

# Maps a batch of texts to the keys to count and, optionally, each text's unresolved pairs.
_KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, pa.ListArray | None]]


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from words to integer IDs. A pair's ID is ``context * size + word``.

    Attributes:
        lookup: Broadcast tables that map frequent words to IDs and test whether a token may be a rare word.
        rare: The ``hash`` and first ID (``number``) of each rare word.
        first_rare: First rare word ID. Lower IDs belong to frequent words.
        size: Total number of IDs.
    """

    lookup: Broadcast
    rare: DataFrame
    first_rare: int
    size: int

    @classmethod
    def of(
        cls, target: DataFrame, background: DataFrame, min_count: int
    ) -> "Vocabulary":
        """Index target words seen at least ``min_count`` times. The background only helps choose what to broadcast."""
        target_counts, background_counts = (
            _compute_partial_counts(docs, lambda texts: (_hash_tokens(texts)[0], None))
            for docs in (target, background)
        )
        combined = target_counts.selectExpr(
            "key AS hash", "count AS target", "count AS seen"
        ).union(
            background_counts.where(f"count >= {_HOT_COUNT}").selectExpr(
                "key", "0", "count"
            )
        )
        counts = combined.groupBy("hash").agg(
            *named_columns(is_known=f"sum(target) >= {min_count}", seen="sum(seen)")
        )
        with scratch_scope():
            counts = _stored(
                counts.where(f"is_known OR seen >= {_HOT_COUNT}"), "word-counts"
            )
            is_frequent = counts["seen"] > _get_rare_count_threshold(counts)
            frequent = (
                counts.where(is_frequent)
                .toArrow()
                .sort_by([("seen", "descending"), ("hash", "ascending")])
            )
            is_known = frequent["is_known"].to_numpy()
            first_rare = _FIRST_WORD + _NUM_FOLDS * int(is_known.sum())
            ranked = with_shuffled_rank(
                counts.where(~is_frequent).where("is_known"),
                "is_known",
                ["hash"],
                "place",
            )
            rare = ranked.selectExpr(
                "hash", f"{first_rare} + {_NUM_FOLDS} * place AS number"
            )
            rare = _stored(rare, "rare-words", is_result=True)

        size = first_rare + _NUM_FOLDS * rare.count()
        if size**2 > np.iinfo(np.int64).max:
            raise OverflowError(
                f"the pairs of {size // _NUM_FOLDS} words cannot be numbered in 64 bits"
            )
        word_ids = np.where(
            is_known, _UNKNOWN + _NUM_FOLDS * np.cumsum(is_known), _UNKNOWN
        )
        lookup = {
            "frequent": pd.Index(frequent["hash"].to_numpy()),
            "numbers": np.append(word_ids, _UNKNOWN),
            "rare_filter": _build_bloom_filter(rare),
            "size": size,
        }
        return cls(
            target.sparkSession.sparkContext.broadcast(lookup), rare, first_rare, size
        )

    def settle(self, pairs: DataFrame) -> DataFrame:
        """Resolve ``key``, ``context_hash`` and ``word_hash`` in materialized rows to the final ``pair`` ID."""
        for hash_column, multiplier in (("context_hash", self.size), ("word_hash", 1)):
            is_unresolved = F.col(hash_column).isNotNull()
            resolved = pairs.where(is_unresolved).join(
                self.rare.withColumnRenamed("hash", hash_column), hash_column, "left"
            )
            resolved = resolved.withColumn(
                "key", F.expr(f"key + {multiplier} * coalesce(number - {_UNKNOWN}, 0)")
            )
            pairs = (
                pairs.where(~is_unresolved)
                .unionByName(resolved.drop("number"))
                .drop(hash_column)
            )
        return pairs.withColumnRenamed("key", "pair")

    def attach(self, rows: DataFrame, word_stats: DataFrame, number: str) -> DataFrame:
        """Join materialized rows to word statistics on the given ID column. Only rows of rare words are shuffled."""
        is_rare = F.col(number) >= self.first_rare
        frequent = rows.where(~is_rare).join(
            word_stats.where(~is_rare).hint("broadcast"), number
        )
        return frequent.union(
            rows.where(is_rare).join(word_stats.where(is_rare), number)
        )


@dataclass(frozen=True)
class MatchedModels:
    """Target and background bigram models with a shared vocabulary.

    Attributes:
        vocabulary: Mapping from words and pairs to IDs.
        word_losses: ``number``, ``target_loss`` and ``background_loss``. Each loss is the word's unigram loss plus
            the backoff penalty that applies when the word is the context.
        gains: ``pair``, ``share`` (of all tokens), ``target_gain`` and ``background_gain``. Rare pairs of two frequent
            words are instead packed into rows with a ``bucket`` and a ``run`` of pairs and their gains.
        buckets: Number of buckets. A pair's bucket is its ID modulo this value.
    """

    vocabulary: Vocabulary
    word_losses: DataFrame
    gains: DataFrame
    buckets: int

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        background: DataFrame,
        min_word_count: int = 2,
        discount: float = 0.7,
    ) -> "MatchedModels":
        """Fit both models on each row's full ``text``. Duplicate rows count again, and null text is treated as empty.

        Tokens are lowercased sequences of letters and digits, or of ASCII punctuation. The vocabulary contains every
        token that occurs at least ``min_word_count`` times in the target, with no size limit. All other tokens map to
        a single unknown word in both models. An empty corpus gives a uniform model.
        """
        if min_word_count < 1:
            raise ValueError(
                "a word of the vocabulary must occur in the target at least once"
            )
        vocabulary = Vocabulary.of(target, background, min_word_count)
        size = vocabulary.size
        buckets = _bucket_count(target, background, vocabulary.size)

        def build_model_exprs(suffix: str, nats_template: str) -> list[str]:
            return [
                f"bigint(rint({_UNITS_PER_NAT} * {nats_template.format(model)})) AS {model}_{suffix}"
                for model in _MODELS
            ]

        with scratch_scope():
            totals = _count_pairs(target, background, vocabulary, buckets)
            runs = totals.where("bucket IS NOT NULL").select("run")
            counts = totals.where("pair IS NOT NULL").select(*_TOTAL_ENTRY_DTYPE.names)
            word_stats, n_tokens = _compute_word_stats(
                counts.union(runs.mapInArrow(_explode_totals, counts.schema)),
                size,
                discount,
            )
            counts = counts.selectExpr(
                "*", f"pair DIV {size} AS context", f"pair % {size} AS word"
            )
            for join_key, stat in (("context", "withheld"), ("word", "alone")):
                stats = word_stats.selectExpr(
                    f"number AS {join_key}", *(f"{model}_{stat}" for model in _MODELS)
                )
                counts = vocabulary.attach(counts, stats, join_key)

            losses = word_stats.selectExpr(
                "number",
                *build_model_exprs(
                    "loss", "-ln({0}_alone * {0}_withheld / greatest({0}, 1))"
                ),
            )
            gains = counts.selectExpr(
                "pair",
                f"(target + background) / {max(n_tokens, 1)} AS share",
                *build_model_exprs(
                    "gain",
                    f"log1p(greatest({{0}} - {discount}D, 0) / ({{0}}_withheld * {{0}}_alone))",
                ),
            )
            run_gains = _compute_run_gains(
                runs, word_stats, vocabulary, buckets, n_tokens, discount
            )
            gains = gains.unionByName(run_gains, allowMissingColumns=True)
            losses, gains = _stored(losses, "word-losses", is_result=True), _stored(
                gains, "gains", is_result=True
            )
        return cls(vocabulary, losses, gains, buckets)

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute each document's per-token loss under both models, in nats.

        A lower difference means the document is closer to the target. The end-of-text marker counts as a token, so a
        null or empty text has one token. Rows with the same ``doc_id``, including null, are scored as one document.
        Other columns are ignored.

        Returns:
            ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``loss_difference``.
        """
        lookup = self.vocabulary.lookup
        size = self.vocabulary.size
        is_rare_word = F.col("number") >= self.vocabulary.first_rare
        is_rare_pair = F.col("share") < FREQUENT_PAIR_SHARE
        frequent_words = (
            self.word_losses.where(~is_rare_word).toArrow().sort_by("number")
        )
        frequent_pairs = (
            self.gains.where(~is_rare_pair).select("pair", *_GAIN_COLUMNS).toArrow()
        )
        loss_tables = docs.sparkSession.sparkContext.broadcast(
            {
                "size": size,
                "word_losses": _to_model_matrix(frequent_words, "loss"),
                "frequent": pd.Index(frequent_pairs["pair"].to_numpy()),
                "gains": _to_model_matrix(frequent_pairs, "gain"),
            }
        )

        def score_texts(texts: pa.Array) -> pa.Array:
            pairs, bounds, unresolved_pairs = _extract_bigrams(
                texts, fold_shift=1, **lookup.value
            )
            columns = _compute_frequent_losses(pairs, bounds, **loss_tables.value) | {
                "open_pairs": unresolved_pairs
            }
            return pa.record_batch(columns).to_struct_array()

        def score_pairs(pairs: pa.Array) -> pa.Array:
            columns = _compute_frequent_losses(
                pairs.to_numpy(), np.arange(len(pairs) + 1), **loss_tables.value
            )
            return pa.record_batch(columns).to_struct_array()

        with scratch_scope():
            partial_losses = map_texts(
                "text",
                score_texts,
                f"{_LOSSES_SCHEMA}, open_pairs array<struct<{_UNRESOLVED_PAIR_SCHEMA}>>",
            )
            partial_losses = _stored(
                docs.select("doc_id", partial_losses.alias("partial")).select(
                    "doc_id", "partial.*"
                ),
                "losses",
            )
            resolved = self.vocabulary.settle(
                partial_losses.selectExpr("doc_id", "inline(open_pairs)")
            )
            resolved = resolved.withColumn(
                "partial", F.arrow_udf(score_pairs, _LOSSES_SCHEMA)("pair")
            )
            resolved = _stored(
                resolved.select("doc_id", "partial.*", "pair"), "late-losses"
            )
            has_rare_word = F.expr(
                f"greatest(pair DIV {size}, pair % {size}) >= {self.vocabulary.first_rare}"
            )
            packed_lookups = partial_losses.drop("open_pairs").union(
                resolved.where(~has_rare_word).drop("pair")
            )

            word_ids = resolved.selectExpr("doc_id", f"pair % {size} AS number")
            rare_words = word_ids.where(is_rare_word).join(self.word_losses, "number")
            rare_word_pairs = resolved.where(has_rare_word).where(
                "length(rare_pairs) > 0"
            )
            rare_word_pairs = rare_word_pairs.join(
                self.gains.where(is_rare_pair), "pair"
            )
            loss_terms = (
                partial_losses.drop("rare_pairs", "open_pairs")
                .union(resolved.drop("rare_pairs", "pair"))
                .union(
                    rare_words.selectExpr(
                        "doc_id", "0", "target_loss", "background_loss"
                    )
                )
                .union(
                    rare_word_pairs.selectExpr(
                        "doc_id", "0", "-target_gain", "-background_gain"
                    )
                )
                .union(
                    _compute_rare_pair_gains(packed_lookups, self.gains, self.buckets)
                )
            )
            mean_exprs = {
                f"{model}_loss": f"sum({model}) / sum(n_tokens) / {_UNITS_PER_NAT}"
                for model in _MODELS
            }
            scores = loss_terms.groupBy("doc_id").agg(
                *named_columns(n_tokens="sum(n_tokens)", **mean_exprs)
            )
            scores = scores.selectExpr(
                "*", "target_loss - background_loss AS loss_difference"
            )
            return _stored(scores, "scores", is_result=True)


def _stored(rows: DataFrame, label: str, is_result: bool = False) -> DataFrame:
    """Materialize the rows and clean up their shuffle files, which would add up to several times the corpus size.

    Arrow batches are capped at ``SLICE_BYTES``, so Python never receives thousands of long documents at once.
    """
    with enable_shuffle_cleanup(rows.sparkSession), limit_arrow_batch_bytes(
        rows.sparkSession, SLICE_BYTES
    ):
        return materialize(rows, label, is_result)


def _materialize_in_passes(
    label: str, build_pass: Callable[[int], DataFrame], is_result: bool = False
) -> DataFrame:
    """Materialize each pass and union the results. ``build_pass(i)`` covers ``bucket % _NUM_PASSES == i``."""
    results = [
        _stored(build_pass(pass_index), label, is_result)
        for pass_index in range(_NUM_PASSES)
    ]
    return reduce(lambda acc, df: acc.union(df), results)


def _compute_rare_pair_gains(
    partial_losses: DataFrame, gains: DataFrame, buckets: int
) -> DataFrame:
    """Look up packed gains for each document's ``rare_pairs`` and return them as partial sums of negative losses."""
    n_tokens = partial_losses.selectExpr("coalesce(sum(n_tokens), 0)").first()[0]
    # A task that joins millions of pairs sees each document many times, so partial aggregation keeps the shuffle small.
    num_partitions = max(
        partial_losses.sparkSession.sparkContext.defaultParallelism,
        n_tokens // (_NUM_PASSES * _COUNTED_TOKENS),
    )
    pairs = partial_losses.select("doc_id", "rare_pairs").coalesce(num_partitions)
    id_type = partial_losses.schema["doc_id"].dataType
    request_schema = (
        StructType()
        .add("bucket", "long")
        .add("run", "binary")
        .add("doc_ids", ArrayType(id_type))
    )
    match_schema = (
        StructType()
        .add("doc_id", id_type)
        .add("target_gain", "integer")
        .add("background_gain", "integer")
    )
    agg_exprs = named_columns(
        n_tokens="0", **{model: f"-sum({model}_gain)" for model in _MODELS}
    )

    def aggregate_pass(pass_index: int) -> DataFrame:
        gain_runs = gains.where(f"bucket % {_NUM_PASSES} = {pass_index}").selectExpr(
            "bucket", "run", "NULL"
        )
        requests = pairs.mapInArrow(
            lambda batches: _build_lookup_runs(batches, buckets, pass_index),
            request_schema,
        )
        runs = requests.union(gain_runs).selectExpr(
            "*", "doc_ids IS NOT NULL AS is_wanted"
        )
        runs = runs.repartition("bucket").sortWithinPartitions("bucket", "is_wanted")
        return (
            runs.mapInArrow(_lookup_gains, match_schema)
            .coalesce(num_partitions)
            .groupBy("doc_id")
            .agg(*agg_exprs)
        )

    return _materialize_in_passes("rare-gains", aggregate_pass)


def _build_lookup_runs(
    batches: Iterable[pa.RecordBatch], buckets: int, pass_index: int
) -> Iterator[pa.RecordBatch]:
    """Pack one pass's ``rare_pairs`` into lookup requests: a ``bucket``, a ``run`` of pairs and their ``doc_ids``."""

    def flush(buffered: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, pairs = (
            column.combine_chunks()
            for column in pa.Table.from_batches(buffered).columns
        )
        # Downcast because NumPy sorts narrow integer types in linear time.
        order = np.argsort(
            (pairs.to_numpy() % buckets).astype(np.min_scalar_type(buckets)),
            kind="stable",
        )
        for start in range(0, len(order), _SENT_TOKENS):
            indices = order[start : start + _SENT_TOKENS]
            chunk = pairs.to_numpy()[indices]
            runs, bounds = _pack_runs(chunk, chunk % buckets)
            yield pa.record_batch(
                runs | {"doc_ids": to_list_array(doc_ids.take(indices), bounds)}
            )

    buffered, num_buffered = [], 0
    for batch in batches:
        pairs = _entries(batch["rare_pairs"], np.int64)
        row_indices = np.repeat(
            np.arange(len(batch)),
            pc.binary_length(batch["rare_pairs"]).to_numpy() // pairs.itemsize,
        )
        selected = np.flatnonzero(pairs % buckets % _NUM_PASSES == pass_index)
        buffered.append(
            pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices[selected]),
                    "pair": pairs[selected],
                }
            )
        )
        num_buffered += len(selected)
        if num_buffered >= _PAIR_BUFFER_SIZE:
            yield from flush(buffered)
            buffered, num_buffered = [], 0
    if num_buffered:
        yield from flush(buffered)


def _lookup_gains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``doc_id`` and gains for each matched pair. Runs must be sorted by ``bucket`` and ``is_wanted``.

    Only one bucket's gains are held in memory. Requests are streamed because duplicate texts make them unbounded.
    """

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys = 2 * batch["bucket"].to_numpy() + batch["is_wanted"].to_numpy(
                zero_copy_only=False
            )
            bounds = np.flatnonzero(np.diff(group_keys, prepend=-1, append=-1))
            yield from (batch[start:end] for start, end in pairwise(bounds))

    gains, pair_index = np.empty(0, _GAIN_ENTRY_DTYPE), pd.Index([], np.int64)
    for (_, is_request), group in groupby(
        split_batches(), lambda rows: (rows["bucket"][0], rows["is_wanted"][0].as_py())
    ):
        if not is_request:
            gains = np.concatenate(
                [_entries(rows["run"], _GAIN_ENTRY_DTYPE) for rows in group]
            )
            pair_index = pd.Index(gains["pair"])
            continue
        for rows in group:
            gain_indices = pair_index.get_indexer(_entries(rows["run"], np.int64))
            hits = np.flatnonzero(gain_indices >= 0)
            columns = {name: gains[name][gain_indices[hits]] for name in _GAIN_COLUMNS}
            yield pa.record_batch(
                {"doc_id": rows["doc_ids"].flatten().take(hits)} | columns
            )


def _get_rare_count_threshold(counts: DataFrame) -> int:
    """Return the smallest ``seen`` threshold that at most ``FREQUENT_WORDS`` words exceed."""
    remaining = FREQUENT_WORDS
    for frequency, num_words in sorted(
        counts.groupBy("seen").count().collect(), reverse=True
    ):
        remaining -= num_words
        if remaining < 0:
            return frequency
    return 0


def _build_bloom_filter(words: DataFrame) -> np.ndarray:
    """Build a Bloom filter of ``_FILTER_BITS`` bits in 64-bit blocks, setting one bit per ``hash``."""
    bit_positions = words.selectExpr(f"int(hash & {_FILTER_BITS - 1}) AS place")
    blocks = bit_positions.groupBy(*named_columns(block="place DIV 64")).agg(
        *named_columns(bits="bit_or(shiftleft(1L, place % 64))")
    )
    block_indices, bits = blocks.toArrow().columns
    bloom_filter = np.zeros(_FILTER_BITS // 64, np.int64)
    bloom_filter[block_indices.to_numpy()] = bits.to_numpy()
    return bloom_filter


def _bucket_count(target: DataFrame, background: DataFrame, size: int) -> int:
    """Choose enough buckets that each fits in a task and no task is idle when small models score many texts."""
    corpora = (target, background)
    n_bytes = sum(
        docs.selectExpr("count(*) + coalesce(sum(octet_length(text)), 0)").first()[0]
        for docs in corpora
    )
    buckets = max(
        n_bytes // _BUCKET_BYTES + 1, _NUM_PASSES * get_parallelism(target.sparkSession)
    )
    # Keep the bucket count coprime with ``size`` so that each word's pairs spread across all buckets.
    while math.gcd(buckets, size) > 1:
        buckets += 1
    return buckets


def _count_pairs(
    target: DataFrame, background: DataFrame, vocabulary: Vocabulary, buckets: int
) -> DataFrame:
    """Count each ``pair`` in ``target`` and ``background`` and materialize the result.

    Pairs of two frequent words are instead packed into rows with a ``bucket`` and a ``run`` of pairs and their counts.
    """
    lookup = vocabulary.lookup
    size = vocabulary.size
    first_rare = vocabulary.first_rare
    corpora = (target, background)
    # Remap pair IDs to one contiguous key range per bucket, so sorting by key also groups by bucket.
    keys_per_bucket = size**2 // buckets + 1

    def extract_keys(texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        pairs, _, unresolved_pairs = _extract_bigrams(
            texts, fold_shift=0, **lookup.value
        )
        return pairs % buckets * keys_per_bucket + pairs // buckets, unresolved_pairs

    def aggregate_bucket(rows: pa.Table) -> pa.Table:
        rows_by_model = (
            rows.filter(pc.equal(rows["model"], model)) for model in range(len(_MODELS))
        )
        (target_keys, background_keys), counts = zip(
            *map(_unpack_counts, rows_by_model)
        )
        keys, indices = np.unique(
            np.concatenate([target_keys, background_keys]), return_inverse=True
        )
        indices[len(target_keys) :] += len(keys)
        sums = np.zeros((len(_MODELS), len(keys)), np.int64)
        np.add.at(sums.ravel(), indices, np.concatenate(counts))
        pairs = keys % keys_per_bucket * buckets + keys // keys_per_bucket
        has_rare_word = np.maximum(*np.divmod(pairs, size)) >= first_rare
        return _build_rows_and_runs(
            {"pair": pairs, **dict(zip(_MODELS, sums))},
            has_rare_word,
            _TOTAL_ENTRY_DTYPE,
            buckets,
        )

    target_counts, background_counts = (
        _compute_partial_counts(docs, extract_keys, keys_per_bucket) for docs in corpora
    )
    with scratch_scope():
        partial_counts = _stored(
            target_counts.selectExpr("0 AS model", "*").union(
                background_counts.selectExpr("1", "*")
            ),
            "partial-counts",
        )
        resolved = vocabulary.settle(
            _stored(
                partial_counts.selectExpr("model", "inline(open_pairs)"), "open-pairs"
            )
        )
        resolved = _stored(resolved.groupBy("model", "pair").count(), "late-counts")
        key_expr = f"pair % {buckets} * {keys_per_bucket} + pair DIV {buckets} AS key"
        bucket_expr = f"pair % {buckets} AS bucket"
        counts = partial_counts.drop("open_pairs").union(
            resolved.selectExpr("model", key_expr, "count", bucket_expr, "NULL AS run")
        )

        def aggregate_pass(pass_index: int) -> DataFrame:
            by_bucket = counts.where(f"bucket % {_NUM_PASSES} = {pass_index}").groupBy(
                "bucket"
            )
            return by_bucket.applyInArrow(
                aggregate_bucket,
                f"pair bigint, target bigint, background bigint, {_RUN_SCHEMA}",
            )

        return _materialize_in_passes("pair-counts", aggregate_pass, is_result=True)


def _compute_partial_counts(
    docs: DataFrame, extract_keys: _KeyExtractor, keys_per_bucket: int | None = None
) -> DataFrame:
    """Return ``key`` and ``count`` rows, pre-aggregated map-side over millions of tokens at a time.

    If ``keys_per_bucket`` is given, rows instead hold a ``bucket`` and a ``run`` of keys and counts. Each text's
    ``open_pairs`` are emitted in a separate row.
    """
    texts = docs.select(sanitize_text("text").alias("text"))
    return texts.mapInArrow(
        lambda batches: _count(
            (batch["text"] for batch in batches), extract_keys, keys_per_bucket
        ),
        _COUNTS_SCHEMA,
    )


def _count(
    batches: Iterable[pa.Array],
    extract_keys: _KeyExtractor,
    keys_per_bucket: int | None,
) -> Iterator[pa.RecordBatch]:
    """Count one partition's keys for ``_compute_partial_counts``, sorting them in place in a fixed-size buffer."""
    pairs_type = pa.list_(
        pa.struct([(name, pa.int64()) for name in ("key", "context_hash", "word_hash")])
    )
    column_types = {
        "key": pa.int64(),
        "count": pa.int64(),
        "bucket": pa.int64(),
        "run": pa.binary(),
        "open_pairs": pairs_type,
    }

    def build_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        num_rows = max(map(len, columns.values()))
        return pa.record_batch(
            {name: pa.nulls(num_rows, dtype) for name, dtype in column_types.items()}
            | columns
        )

    def flush(buffered_keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        buffered_keys.sort()
        for start in range(0, len(buffered_keys), _SENT_TOKENS):
            keys, counts = np.unique(
                buffered_keys[start : start + _SENT_TOKENS], return_counts=True
            )
            yield (
                build_batch(**_pack_counts(keys, counts, keys_per_bucket))
                if keys_per_bucket
                else build_batch(key=keys, count=counts)
            )

    buffer = np.empty(_COUNTED_TOKENS, np.int64)
    num_buffered = 0
    for texts in batches:
        for row_slice in iter_slices(texts):
            keys, unresolved_pairs = extract_keys(texts[row_slice])
            if unresolved_pairs:
                yield build_batch(open_pairs=unresolved_pairs)
            while len(keys) >= (free_slots := len(buffer) - num_buffered):
                buffer[num_buffered:] = keys[:free_slots]
                yield from flush(buffer)
                keys, num_buffered = keys[free_slots:], 0
            buffer[num_buffered : num_buffered + len(keys)] = keys
            num_buffered += len(keys)
    yield from flush(buffer[:num_buffered])


def _pack_counts(
    keys: np.ndarray, counts: np.ndarray, keys_per_bucket: int
) -> dict[str, np.ndarray | pa.Array]:
    """Pack sorted keys and their counts into runs."""
    return _pack_runs(
        np.rec.fromarrays([keys, counts], _RUN_ENTRY_DTYPE), keys // keys_per_bucket
    )[0]


def _unpack_counts(rows: pa.Table) -> list[np.ndarray]:
    """Return arrays of all keys and counts, from both packed runs and individual rows."""
    entries = _entries(rows["run"], _RUN_ENTRY_DTYPE)
    return [
        np.concatenate([entries[name], rows[name].drop_null().to_numpy()])
        for name in _RUN_ENTRY_DTYPE.names
    ]


def _pack_runs(
    entries: np.ndarray, buckets: np.ndarray
) -> tuple[dict[str, np.ndarray | pa.Array], np.ndarray]:
    """Pack entries already grouped by bucket, returning the ``bucket`` and ``run`` columns and the run bounds."""
    is_run_start = np.diff(buckets, prepend=-1) != 0
    is_run_start[::_RUN_KEYS] = True
    bounds = np.append(np.flatnonzero(is_run_start), len(entries))
    return {
        "bucket": buckets[is_run_start],
        "run": _to_binary_array(entries, bounds),
    }, bounds


def _build_rows_and_runs(
    columns: dict[str, np.ndarray],
    keep_unpacked: np.ndarray,
    dtype: np.dtype,
    buckets: int,
) -> pa.Table:
    """Return one row per pair selected by ``keep_unpacked``, followed by the remaining pairs packed into runs."""
    rows = pa.table({name: values[keep_unpacked] for name, values in columns.items()})
    entries = np.rec.fromarrays(
        [columns[name][~keep_unpacked] for name in dtype.names], dtype
    )
    runs, _ = _pack_runs(entries, entries["pair"] % buckets)
    return pa.concat_tables([rows, pa.table(runs)], promote_options="default")


def _to_binary_array(entries: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each segment of the entries to one binary value. Spark transfers bytes much faster than numbers."""
    _, offsets = pa.array(bounds * entries.itemsize, pa.int32()).buffers()
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(entries.tobytes())]
    )


def _entries(runs: pa.Array | pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(runs.drop_null().to_pylist()), dtype)


def _explode_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode runs of aggregated counts into one row per pair."""
    for batch in batches:
        entries = _entries(batch["run"], _TOTAL_ENTRY_DTYPE)
        yield pa.record_batch(
            {name: entries[name] for name in _TOTAL_ENTRY_DTYPE.names}
        )


def _compute_run_gains(
    runs: DataFrame,
    word_stats: DataFrame,
    vocabulary: Vocabulary,
    buckets: int,
    n_tokens: int,
    discount: float,
) -> DataFrame:
    """Convert runs of counts to ``MatchedModels.gains`` rows, using broadcast statistics of the frequent words."""

    def broadcast_stat(stat: str) -> Broadcast:
        frequent = word_stats.where(f"number < {vocabulary.first_rare}")
        table = frequent.select(
            "number", *(f"{model}_{stat}" for model in _MODELS)
        ).toArrow()
        return word_stats.sparkSession.sparkContext.broadcast(
            _to_model_matrix(table.sort_by("number"), stat)
        )

    backoff_mass = broadcast_stat("withheld")
    unigram_probs = broadcast_stat("alone")
    size = vocabulary.size

    def compute_gains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _entries(batch["run"], _TOTAL_ENTRY_DTYPE)
            context_ids, word_ids = np.divmod(entries["pair"], size)
            discounted_counts = np.maximum(
                np.stack([entries[model] for model in _MODELS], axis=1) - discount, 0
            )
            with np.errstate(divide="raise", invalid="raise"):
                nats = np.log1p(
                    discounted_counts
                    / (
                        backoff_mass.value.take(context_ids, axis=0)
                        * unigram_probs.value.take(word_ids, axis=0)
                    )
                )
            gains = dict(
                zip(_GAIN_COLUMNS, np.rint(_UNITS_PER_NAT * nats).astype(np.int64).T)
            )
            share = (entries["target"] + entries["background"]) / n_tokens
            columns = {"pair": entries["pair"], "share": share} | gains
            yield from _build_rows_and_runs(
                columns, share >= FREQUENT_PAIR_SHARE, _GAIN_ENTRY_DTYPE, buckets
            ).to_batches()

    return runs.mapInArrow(
        compute_gains,
        f"pair bigint, share double, target_gain bigint, background_gain bigint, {_RUN_SCHEMA}",
    )


def _compute_word_stats(
    counts: DataFrame, size: int, discount: float
) -> tuple[DataFrame, int]:
    """Return per-word statistics and the total token count.

    For each word ID and model, these are the count, unigram probability (``alone``) and backoff mass (``withheld``).
    """
    # Each token is the context of exactly one token, so the totals per context are also the unigram counts.
    zero_counts = counts.sparkSession.range(size).selectExpr("id", "0", "0")
    sum_exprs = {model: f"sum({model})" for model in _MODELS}
    backoff_exprs = {
        f"{m}_withheld": f"if(sum({m}) > 0, {discount}D * count_if({m} > 0), 1D)"
        for m in _MODELS
    }
    word_stats = (
        counts.selectExpr(f"pair DIV {size} AS number", *_MODELS)
        .union(zero_counts)
        .groupBy("number")
    )
    word_stats = _stored(
        word_stats.agg(*named_columns(**backoff_exprs, **sum_exprs)), "words"
    )
    fold_totals = sorted(
        word_stats.groupBy(*named_columns(fold=f"number % {_NUM_FOLDS}"))
        .agg(*named_columns(**sum_exprs))
        .collect()
    )

    for model in _MODELS:
        smoothed_total = F.lit(
            [fold[model] + 0.5 * size / _NUM_FOLDS for fold in fold_totals]
        )[F.expr(f"int(number % {_NUM_FOLDS})")]
        word_stats = word_stats.withColumn(
            f"{model}_alone", (F.col(model) + 0.5) / smoothed_total
        )
    return word_stats, sum(fold[model] for fold in fold_totals for model in _MODELS)


def _to_model_matrix(table: pa.Table, stat: str) -> np.ndarray:
    """Return ``stat`` as a matrix with one column per model and a trailing row of zeros for lookup misses."""
    return np.stack(
        [np.append(table[f"{model}_{stat}"].to_numpy(), 0) for model in _MODELS], axis=1
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(folded(texts), ALNUM_PUNCTUATION_CLASSES)
    return words.hashes().view(np.int64), words.bounds


def _extract_bigrams(
    texts: pa.Array,
    fold_shift: int,
    frequent: pd.Index,
    numbers: np.ndarray,
    rare_filter: np.ndarray,
    size: int,
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Return the resolved pair IDs, each text's bounds within them, and the unresolved pairs.

    IDs refer to each text's own fold when ``fold_shift`` is 0, and to the next fold when it is 1.
    """
    hashes, bounds = _hash_tokens(texts)
    frequent_indices = frequent.get_indexer(hashes)
    is_unresolved = frequent_indices < 0
    bit_positions = hashes[is_unresolved] & (64 * len(rare_filter) - 1)
    is_unresolved[is_unresolved] = (
        rare_filter[bit_positions // 64] >> bit_positions % 64
    ) & 1

    folds = np.repeat(
        (segment_sums(hashes, bounds) + fold_shift) % _NUM_FOLDS, np.diff(bounds) + 1
    )
    word_ids = np.insert(numbers[frequent_indices], bounds[1:], _BOUNDARY)
    hashes = np.insert(hashes, bounds[1:], 0)
    is_unresolved = np.insert(is_unresolved, bounds[1:], False)
    bounds = bounds + np.arange(len(bounds))
    pairs = (lag_within_segments(word_ids, bounds) + folds) * size + word_ids + folds

    is_context_unresolved = lag_within_segments(is_unresolved, bounds)
    unresolved_indices = np.flatnonzero(is_unresolved | is_context_unresolved)
    columns = {
        "key": pairs[unresolved_indices],
        "context_hash": pa.array(
            hashes[unresolved_indices - 1],
            mask=~is_context_unresolved[unresolved_indices],
        ),
        "word_hash": pa.array(
            hashes[unresolved_indices], mask=~is_unresolved[unresolved_indices]
        ),
    }
    unresolved_bounds = np.searchsorted(unresolved_indices, bounds)
    unresolved_pairs = to_list_array(
        pa.record_batch(columns).to_struct_array(), unresolved_bounds
    )
    return (
        np.delete(pairs, unresolved_indices),
        bounds - unresolved_bounds,
        unresolved_pairs,
    )


def _compute_frequent_losses(
    pairs: np.ndarray,
    bounds: np.ndarray,
    size: int,
    word_losses: np.ndarray,
    frequent: pd.Index,
    gains: np.ndarray,
) -> dict[str, np.ndarray | pa.Array]:
    """Return each segment's token count, partial losses from frequent words and pairs, and remaining rare pairs."""
    gain_indices = frequent.get_indexer(pairs)
    losses = word_losses.take(pairs % size, axis=0, mode="clip") - gains.take(
        gain_indices, axis=0
    )
    rare_indices = np.flatnonzero(gain_indices < 0)
    return {
        "n_tokens": np.diff(bounds),
        **dict(zip(_MODELS, segment_sums(losses, bounds).T)),
        "rare_pairs": _to_binary_array(
            pairs[rare_indices], np.searchsorted(rare_indices, bounds)
        ),
    }
