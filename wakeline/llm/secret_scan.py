"""Secret detection and redaction using only Spark built-in functions.

Regular expressions detect secrets in known formats. Any other long token is scored by two first-order character
Markov models, one for random strings and one for ordinary identifiers, and is flagged if it is much more likely under
the first. Scanning is a projection and requires no shuffle.
"""

import codecs
import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.corpus import load_model, save_model


@dataclass(frozen=True)
class Detector:
    """A regex rule for one kind of secret: ``group`` of each leftmost, non-overlapping match, if long enough."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    # Substring prefilter: texts containing none of these cannot match, so the regex is skipped.
    clues: tuple[str, ...] = ("",)


SECRET_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
        clues=("=", ":"),
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}", min_length=18, clues=("AKIA",)),
    Detector("hex", "[0-9a-f]{16,}", min_length=16),
)
RANDOM_TOKEN_DETECTOR = Detector("random", "[A-Za-z0-9+/_-]{16,}", min_length=16)

# Markov states: state 0 covers token boundaries and out-of-alphabet characters, followed by one per character below.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_STATE_TO_CLASS = [
    0,
    *(
        class_id
        for class_id, members in enumerate(_CHARACTER_CLASSES, 1)
        for _ in members
    ),
]
_NUM_STATES = len(_STATE_TO_CLASS)

# Minimum weight of the character-class estimate in each transition probability, so that identifiers in
# languages missing from the training samples still score as ordinary.
_CLASS_WEIGHT = 0.25


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of random strings versus ordinary identifiers, one per character transition."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Train both Markov chains on all rows of ``sample`` (a string) and ``is_random`` (a boolean).

        Rows with a null in either column are ignored. Unless both labels are present, no token is classified as random.
        Only the two fixed-size tables of transition counts are collected to the driver.
        """
        transitions = samples.dropna(subset=["sample", "is_random"]).select(
            "is_random",
            F.explode(_get_transition_indices(F.col("sample"))).alias("transition"),
        )
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for is_random, transition, count in (
            transitions.groupBy("is_random", "transition").count().collect()
        ):
            counts[is_random][divmod(transition, _NUM_STATES)] = count
        if not all(counts.values()):
            return cls((0.0,) * _NUM_STATES**2)
        return cls(
            tuple(
                math.log(p / q)
                for p, q in zip(
                    _smooth_transition_probabilities(counts[True]),
                    _smooth_transition_probabilities(counts[False]),
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RandomnessModel":
        """Load a saved model from a directory."""
        return cls(tuple(load_model(spark, path)["log_ratios"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory with no existing model. Only the log ratios are written, never any samples."""
        save_model(spark, path, {"log_ratios": self.log_ratios})

    def score(self, token: Column) -> Column:
        """Return the token's mean log-likelihood ratio per transition, in nats. Positive means more likely random."""
        log_ratios = F.split(
            F.lit(",".join(f"{ratio:.5f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        total = F.aggregate(
            _get_transition_indices(token),
            F.lit(0.0),
            lambda acc, index: acc + F.get(log_ratios, index),
        )
        return total / (F.length(token) + 1)


def generate_training_samples(
    docs: DataFrame, sample_documents: int = 4_000, phrases_per_document: int = 8
) -> DataFrame:
    """Generate synthetic labelled samples from an unlabelled corpus.

    Ordinary identifiers are three-word phrases from the corpus in common naming conventions, and words padded with
    separator or placeholder characters. Random strings are digests in common key encodings. Phrases are drawn from
    a hash-based sample of ``sample_documents`` documents on average.
    """
    seed = F.xxhash64("doc_id", "text")
    sampled_docs = docs.filter(
        F.pmod(seed, F.lit(max(docs.count(), 1))) < sample_documents
    )

    def extract_phrases(words: Column) -> Column:
        indices = F.sequence(F.lit(0), F.lit(phrases_per_document - 1))
        stride = F.size(words) / phrases_per_document
        return F.transform(
            indices, lambda i: F.slice(words, (i * stride).cast("int") + 1, 3)
        )

    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit("[A-Za-z]+"), 0)
    phrases = sampled_docs.select(
        seed.alias("seed"),
        F.posexplode(_bind_once(words, extract_phrases)).alias("number", "phrase"),
    )
    phrases = phrases.filter("size(phrase) > 0").selectExpr(
        "lower(array_join(phrase, ' ')) AS phrase",
        "shiftrightunsigned(xxhash64(seed, number), 1) AS draw",
        "unhex(sha2(concat(seed, ':', number), 384)) AS noise",
    )
    identifier_exprs = (
        "replace(phrase, ' ', '')",
        "replace(phrase, ' ', '_')",
        "replace(phrase, ' ', '-')",
        "replace(initcap(phrase), ' ', '')",
        "upper(replace(phrase, ' ', '_'))",
        "concat(replace(phrase, ' ', '/'), '/', draw % 9973)",
        "concat(replace(phrase, ' ', '_'), '_', date_from_unix_date(int(draw % 24989)))",
        "rpad(substring_index(phrase, ' ', 1), 20, substring('-_/+xX0', draw % 7 + 1, 1))",
    )
    random_exprs = (
        "lower(hex(left(noise, 16)))",
        "hex(left(noise, 16))",
        "left(base64(noise), 32)",
        "translate(left(base64(noise), 32), '+/', '-_')",
        "lower(translate(left(base64(noise), 32), '+/', ''))",
        "upper(translate(left(base64(noise), 32), '+/', ''))",
    )
    sample_exprs = [
        f"elt(int(draw % {len(exprs)}) + 1, {', '.join(exprs)})"
        for exprs in (identifier_exprs, random_exprs)
    ]
    return phrases.selectExpr(
        f"stack(2, {sample_exprs[0]}, false, {sample_exprs[1]}, true) AS (sample, is_random)"
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_score: float = 0.5
) -> DataFrame:
    """Add ``spans``: the secrets found in each full text, as structs of ``kind``, ``start``, ``end`` and ``score``.

    Spans use zero-based, end-exclusive code point offsets and may overlap. They are sorted by start, then by kind in
    ``SECRET_DETECTORS`` order, with ``random`` last. Matches of those detectors are reported regardless of score, while
    ``random`` tokens must score at least ``min_score``. An additional field, ``match_start``, is the offset of the full
    match: the start of the key name for an assignment, and equal to ``start`` for all other kinds.

    Each row is scanned independently, including duplicates. A null or empty text has no spans. Other columns are
    preserved, but an existing ``spans`` column is overwritten.
    """
    return docs.withColumn("spans", _find_secret_spans(F.col("text"), model, min_score))


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_score: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping spans into a single mask.

    No rows or columns are added or dropped. Null texts and texts without secrets are unchanged.
    """
    text = F.col("text")

    def redact(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(text)

    return docs.withColumn(
        "text", _bind_once(_find_secret_spans(text, model, min_score), redact)
    )


def _smooth_transition_probabilities(
    counts: Mapping[tuple[int, int], int],
) -> list[float]:
    """Return transition probabilities in row-major order, interpolated with character-class probabilities."""
    class_sizes = Counter(_STATE_TO_CLASS)
    state_totals = Counter()
    class_pair_counts = Counter()
    class_totals = Counter()
    for (state, next_state), count in counts.items():
        state_totals[state] += count
        class_pair_counts[_STATE_TO_CLASS[state], _STATE_TO_CLASS[next_state]] += count
        class_totals[_STATE_TO_CLASS[state]] += count

    def estimate_probability(state: int, next_state: int) -> float:
        source_class = _STATE_TO_CLASS[state]
        target_class = _STATE_TO_CLASS[next_state]
        class_prob = (class_pair_counts[source_class, target_class] + 1) / (
            class_totals[source_class] + len(class_sizes)
        )
        prior_prob = class_prob / class_sizes[target_class]
        bigram_prob = (counts[state, next_state] + _NUM_STATES * prior_prob) / (
            state_totals[state] + _NUM_STATES
        )
        return _CLASS_WEIGHT * prior_prob + (1 - _CLASS_WEIGHT) * bigram_prob

    return [
        estimate_probability(state, next_state)
        for state in range(_NUM_STATES)
        for next_state in range(_NUM_STATES)
    ]


def _get_transition_indices(token: Column) -> Column:
    """Return the indices of the token's character transitions, starting and ending in the boundary state."""
    boundary = F.array(F.lit(0))
    characters = F.filter(F.split(token, ""), lambda character: character != "")
    return _bind_once(
        F.transform(characters, lambda character: F.instr(F.lit(_ALPHABET), character)),
        lambda states: F.zip_with(
            F.concat(boundary, states),
            F.concat(states, boundary),
            lambda a, b: a * _NUM_STATES + b,
        ),
    )


def _find_secret_spans(
    text: Column, model: RandomnessModel, min_score: float
) -> Column:
    detector_spans = [
        _find_detector_spans(text, detector, rank, model)
        for rank, detector in enumerate((*SECRET_DETECTORS, RANDOM_TOKEN_DETECTOR))
    ]
    detector_spans[-1] = F.filter(
        detector_spans[-1], lambda span: span["score"] >= min_score
    )
    return F.transform(
        F.sort_array(F.concat(*detector_spans)), lambda span: span.dropFields("rank")
    )


def _find_detector_spans(
    text: Column, detector: Detector, rank: int, model: RandomnessModel
) -> Column:
    """Return one detector's spans. Spark does not expose match offsets, so they are derived from cumulative lengths."""
    pattern = F.lit(detector.pattern)

    def build_span(finding: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(finding["secret"]),
            "rank": F.lit(rank),
            "end": end,
            "kind": F.lit(detector.kind),
            "score": model.score(finding["secret"]),
            "match_start": end - F.length(finding["match"]),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        secrets = (
            F.regexp_extract_all(text, pattern, detector.group)
            if detector.group
            else matches
        )
        findings = F.zip_with(
            matches,
            secrets,
            lambda match, secret: F.struct(
                match.alias("match"), secret.alias("secret")
            ),
        )
        return F.when(F.size(matches) > 0, F.zip_with(findings, ends, build_span))

    passes_prefilter = F.exists(
        F.lit(list(detector.clues)), lambda substring: text.contains(substring)
    )
    spans = F.coalesce(
        F.when(
            passes_prefilter,
            _bind_once(F.regexp_extract_all(text, pattern, 0), locate_matches),
        ),
        F.array(),
    )
    return F.filter(
        spans, lambda span: span["end"] - span["start"] >= detector.min_length
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the text outside the spans with ``mask``. Slicing uses UTF-32 for constant-time access by offset."""
    gap_ends = F.array_append(spans["start"], F.length(text))
    gap_starts = F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0)
    byte_order_mark = F.lit(codecs.BOM_UTF32_BE)

    def extract_gaps(utf32_bytes: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = F.concat(
                byte_order_mark,
                F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return F.when(end >= start, F.decode(gap_bytes, "UTF-32"))

        return F.zip_with(gap_starts, gap_ends, extract_gap)

    return F.array_join(_bind_once(F.encode(text, "UTF-32"), extract_gaps), mask)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running aggregate in O(log n) passes. Appending to an array would take quadratic time."""

    def combine_at_stride(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: F.coalesce(
                combine(total, F.get(totals, i - stride)), total
            ),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(
            F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            combine_at_stride,
        )

    return _bind_once(values, scan)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a loop."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
