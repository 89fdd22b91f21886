"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (ACL 2012): n-grams that are discriminative under naive
Bayes are penalised less. Tasks count hashed n-grams per label, features are selected by chi-squared statistic, and
their weights are fitted by coordinate descent. A label is weaker evidence for each n-gram of a long text than of a
short one, so long texts are downweighted in these counts; otherwise their rare words would displace the insults of a
language with few labelled texts.

Each count is damped according to the n-gram's expected frequency in non-toxic text of the same length. Common n-grams
therefore do not inflate the scores of long texts, while a few insults count in full regardless of text length.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, least, lit, log

from wakeline.llm.characters import (
    Characters,
    iter_batch_slices,
    caseless_alphabet,
    find_run_starts,
)
from wakeline.llm.corpus import sanitise_text
from wakeline.llm.labelled import prior_log_odds, sigmoid, sample_training_data
from wakeline.llm.workers import prepare_workers
from wakeline.sources.scratch import materialise, scratch_scope

NGRAM_LENGTHS = (4, 6, 8)
HASH_BITS = 22
SLICE_BITS = 14
# Limit each text's contribution to the per-label counts: cap n-gram repeats and downweight longer texts.
MOST_REPEATS = 3
FULL_WEIGHT_CHARACTERS = 1000
# Per-label counts are summed in fixed point at this resolution, so the totals are independent of row order.
COUNT_STEP = 1 / 256
# Additive smoothing for the numerator and denominator of a log-count ratio.
SMOOTHING_COUNT = 10
# An n-gram's count is halved when its expected count in the text equals this value.
HALVING_COUNT = 0.02
# Feature values are quantised to one byte with this step size.
VALUE_STEP = 1 / 16
# Approximate minimum input per counting task; smaller tasks cannot separate discriminative n-grams from noise.
CHARACTERS_PER_TASK = 2**22
# Number of candidate buckets counted exactly per selected feature.
SHORTLIST_FACTOR = 8


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Fitting collects a matrix of up to ``max_training_rows * max_features`` bytes."""

    max_training_rows: int = 40_000
    max_features: int = 1024
    l1_penalty: float = 0.5
    l2_penalty: float = 2.0
    epochs: int = 15


@dataclass(frozen=True)
class Features:
    """N-gram hash buckets in ascending order, with their log-count ratios and rates per non-toxic character."""

    buckets: np.ndarray
    ratios: np.ndarray
    harmless_rates: np.ndarray

    def values(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the sparse feature matrix in chunks of (row indices, feature indices, quantised values)."""
        feature_mask = _bucket_mask(self.buckets)
        for batch_slice in iter_batch_slices(texts):
            rows, buckets, counts, lengths = _count_ngrams(
                texts[batch_slice], feature_mask
            )
            feature_indices = np.searchsorted(self.buckets, buckets)
            values = np.log2(
                1
                + counts
                / (1 + lengths * self.harmless_rates[feature_indices] / HALVING_COUNT)
            )
            yield batch_slice.start + rows, feature_indices, np.minimum(
                np.rint(values / VALUE_STEP), 255
            ).astype(np.uint8)


@dataclass(frozen=True)
class ToxicityClassifier:
    """Logistic regression model with log odds ``intercept + sum(value * ratio * weight)`` over the features."""

    features: Features
    weights: np.ndarray
    intercept: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
    ) -> "ToxicityClassifier":
        """Train a model to predict ``labels.toxic`` from the full text of a bounded sample of labelled documents.

        See ``sample_training_data`` for how null, duplicate and tied labels are handled. If the sample has no toxic
        text (e.g. empty input), every text scores 0; if it has only toxic text, all get the same score above 0.5.
        """
        prepare_workers(docs.sparkSession)
        with scratch_scope(docs.sparkSession):
            sample = materialise(
                sample_training_data(docs, labels, "toxic", settings.max_training_rows)
            )
            features = _select_ngram_features(sample, settings.max_features)
            design_matrix, targets = _build_design_matrix(sample, features)
        return cls(
            features,
            *_fit_elastic_net(design_matrix, features.ratios, targets, settings),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the toxicity probability, computed from the full ``text`` alone and without a shuffle.

        Null text is scored as an empty string, and identical texts get identical scores. An existing ``score`` column
        is replaced; all other columns pass through unchanged, including nulls. Empty input gives empty output.
        """
        prepare_workers(docs.sparkSession)
        return docs.withColumn("score", self._probability(sanitise_text()))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below the threshold, preserving all input columns regardless of name."""
        prepare_workers(docs.sparkSession)
        return docs.filter(self._probability(sanitise_text()) < threshold)

    def _probability(self, text: Column) -> Column:
        @arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            log_odds = np.full(len(texts), self.intercept)
            coefficients = self.weights * self.features.ratios * VALUE_STEP
            for rows, feature_indices, quantised_values in self.features.values(texts):
                np.add.at(
                    log_odds, rows, coefficients[feature_indices] * quantised_values
                )
            return pa.array(sigmoid(log_odds))

        return score_batch(text)


def _bucket_mask(buckets: np.ndarray) -> np.ndarray:
    mask = np.zeros(2**HASH_BITS, bool)
    mask[buckets] = True
    return mask


def _count_ngrams(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Count hashed n-grams, returning the row index, bucket, count and text length per distinct (text, bucket) pair.

    Case is ignored, non-alphanumeric characters are treated as spaces, and each text is padded with a space at
    both ends.
    """
    characters = Characters.of([f" {text}" for text in texts.to_pylist()])
    lengths = np.diff(characters.offsets)
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    hashes = char_codes = caseless_alphabet().take(characters.codes) + np.uint32(1)
    keys = []
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = hashes[:-1] * np.uint32(0x01000193) + char_codes[length - 1 :]
        if length in NGRAM_LENGTHS:
            buckets = (hashes * np.uint32(0x9E3779B1)) >> (32 - HASH_BITS)
            starts = (
                np.arange(len(buckets))
                if bucket_mask is None
                else np.flatnonzero(bucket_mask.take(buckets))
            )
            starts = starts[text_indices[starts] == text_indices[starts + length - 1]]
            keys.append(text_indices[starts] << HASH_BITS | buckets[starts])
    keys = np.sort(np.concatenate(keys))
    run_starts = find_run_starts(keys)
    rows = keys[run_starts] >> HASH_BITS
    return (
        rows,
        keys[run_starts] & (2**HASH_BITS - 1),
        np.diff(run_starts, append=len(keys)),
        lengths[rows],
    )


def _sum_partition_counts(
    batches: Iterator[pa.RecordBatch],
    names: Sequence[str],
    wanted: np.ndarray | None = None,
) -> np.ndarray:
    """Sum one partition's counts into a (name, bucket) matrix. If ``wanted`` is given, other buckets stay 0."""
    sums = np.zeros((len(names), 2**HASH_BITS), np.int32)
    bucket_mask = None if wanted is None else _bucket_mask(wanted)
    for batch in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["text"])
    ):
        rows, buckets, counts, lengths = _count_ngrams(batch["text"], bucket_mask)
        labels = batch["label"].to_numpy()[rows]
        weighted = np.minimum(counts, MOST_REPEATS) * np.minimum(
            FULL_WEIGHT_CHARACTERS / lengths, 1
        )
        increments = {
            "toxic": weighted * labels,
            "harmless": weighted * (1 - labels),
            "holders": 1 - labels,
        }
        for total, name in zip(sums, names):
            np.add.at(
                total, buckets, np.rint(increments[name] / COUNT_STEP).astype(np.int32)
            )
    return sums


def _counts_by_label(sample: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """Compute each bucket's weighted ``toxic`` and ``harmless`` counts and non-toxic document frequency (``holders``).

    Each task pre-aggregates into fixed-size arrays and emits them in slices, so frequent n-grams cause no skew.
    All buckets are counted unless ``wanted`` is given.
    """
    names = ("toxic", "harmless", "holders")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _sum_partition_counts(batches, names, wanted)
        buckets = np.flatnonzero(sums.any(axis=0)).astype(np.int32)
        offsets = find_run_starts(buckets >> SLICE_BITS)
        arrays = (
            pa.ListArray.from_arrays([*offsets, len(buckets)], values)
            for values in (buckets, *sums[:, buckets])
        )
        yield pa.record_batch(
            [buckets[offsets] >> SLICE_BITS, *arrays], ["slice", "bucket", *names]
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        flat = {
            name: partial_counts[name].combine_chunks().flatten().to_numpy()
            for name in ("bucket", *names)
        }
        buckets, inverse = np.unique(flat["bucket"], return_inverse=True)
        return pa.table(
            {"bucket": buckets}
            | {name: np.bincount(inverse, flat[name]) * COUNT_STEP for name in names}
        )

    slices = sample.mapInArrow(
        count_partition,
        "slice int, " + ", ".join(f"{name} array<int>" for name in ("bucket", *names)),
    )
    return slices.groupBy("slice").applyInArrow(
        merge_counts, "bucket int, toxic double, harmless double, holders double"
    )


def _chi_squared(
    toxic: Column | np.ndarray,
    harmless: Column | np.ndarray,
    share: float,
    smoothing: float = 1,
) -> Column | np.ndarray:
    """Compute the chi-squared statistic up to a constant factor, where ``share`` is the toxic fraction of all text."""
    return (toxic - share * (toxic + harmless)) ** 2 / (toxic + harmless + smoothing)


def _shortlist(
    sample: DataFrame, tasks: int, share: float, size: int
) -> tuple[np.ndarray, float]:
    """Return the ``size`` buckets with the highest chi-squared upper bounds, and an upper bound for all other buckets.

    The sample must have at most ``tasks`` partitions. By the Cauchy-Schwarz inequality, a bucket's statistic is at
    most the sum of its per-partition statistics, so each task emits only a cutoff and its top buckets' excess over it.
    """
    sentinel_bucket = -1

    def emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chi2 = np.concatenate(
            [
                _chi_squared(*(chunk * COUNT_STEP), share, smoothing=1 / tasks).astype(
                    np.float32
                )
                for chunk in np.hsplit(
                    _sum_partition_counts(batches, ("toxic", "harmless")),
                    2 ** (HASH_BITS - SLICE_BITS),
                )
            ]
        )
        rank = max(len(chi2) - size - 1, 0)
        cutoff = np.partition(chi2, rank)[rank]
        top = np.flatnonzero(chi2 > cutoff)
        yield pa.record_batch(
            {
                "bucket": np.append(sentinel_bucket, top),
                "bound": np.append(cutoff, chi2[top] - cutoff),
            }
        )

    sums = (
        sample.mapInArrow(emit_candidates, "bucket long, bound float")
        .groupBy("bucket")
        .agg(F.sum("bound").alias("bound"))
    )
    candidates = materialise(
        sums.orderBy(col("bucket") != sentinel_bucket, desc("bound")).limit(size + 1)
    )
    buckets, bounds = (
        column.to_numpy() for column in candidates.toArrow().sort_by("bucket").columns
    )
    upper_bound = bounds[0] + min(bounds[1:], default=0)
    # Add a margin for float32 rounding error.
    return buckets[1:], upper_bound + 1e-5 * (1 + upper_bound)


def _select_ngram_features(sample: DataFrame, count: int) -> Features:
    """Select the buckets with the highest chi-squared statistic, or none unless the sample contains both classes.

    A bucket's weighted count must exceed what a single occurrence can contribute. The full counts are several times
    larger than the texts, so they are shuffled only if the shortlist is not guaranteed to contain the top buckets.
    """
    label = col("label")
    length = F.length("text") + 2
    weight = least(length, lit(FULL_WEIGHT_CHARACTERS))
    totals = (
        F.sum(weight),
        F.sum(label * weight),
        F.sum(length),
        F.sum((1 - label) * length),
    )
    total_weight, toxic_weight, total_chars, harmless_chars = sample.agg(
        *totals
    ).first()
    if not toxic_weight or not harmless_chars:
        return Features(np.zeros(0, np.int32), np.zeros(0), np.zeros(0))
    toxic_share = toxic_weight / total_weight
    toxic = col("toxic")
    harmless = col("harmless")
    chi2 = _chi_squared(toxic, harmless, toxic_share)
    ratio = log(
        (toxic / toxic_share + SMOOTHING_COUNT)
        / (harmless / (1 - toxic_share) + SMOOTHING_COUNT)
    )
    rate = col("holders") / harmless_chars
    num_partitions = math.ceil(total_chars / CHARACTERS_PER_TASK)
    sample = sample.coalesce(num_partitions)

    def select_top_buckets(wanted: np.ndarray | None) -> pa.Table:
        counts = _counts_by_label(sample, wanted).filter(toxic + harmless > 1)
        top_buckets = materialise(counts.orderBy(chi2.desc(), "bucket").limit(count))
        return (
            top_buckets.withColumns({"ratio": ratio, "rate": rate, "dependence": chi2})
            .toArrow()
            .sort_by("bucket")
        )

    candidates, upper_bound = _shortlist(
        sample, num_partitions, toxic_share, SHORTLIST_FACTOR * count
    )
    selected = select_top_buckets(candidates)
    if np.count_nonzero(selected["dependence"].to_numpy() > upper_bound) < count:
        selected = select_top_buckets(None)
    return Features(
        *(selected[name].to_numpy() for name in ("bucket", "ratio", "rate"))
    )


def _build_design_matrix(
    sample: DataFrame, features: Features
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the quantised (feature, document) matrix and the labels, with documents ordered by ``doc_id``."""

    @arrow_udf("binary")
    def encode_features(texts: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(features.buckets)), np.uint8)
        for rows, feature_indices, quantised_values in features.values(texts):
            matrix[rows, feature_indices] = quantised_values
        return pa.array([row.tobytes() for row in matrix], pa.binary())

    rows = sample.select(
        "doc_id", "label", encode_features("text").alias("steps")
    ).collect()
    rows.sort()
    design_matrix = np.empty((len(features.buckets), len(rows)), np.uint8)
    for index, row in enumerate(rows):
        design_matrix[:, index] = np.frombuffer(row.steps, np.uint8)
    return design_matrix, np.array([row.label for row in rows])


def _fit_elastic_net(
    columns: np.ndarray,
    ratios: np.ndarray,
    labels: np.ndarray,
    settings: TrainingSettings,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept by elastic-net coordinate descent, clipping each Newton step for stability."""
    weights = np.zeros(len(ratios))
    if not labels.any():
        return weights, -np.inf
    intercept = prior_log_odds(labels)
    log_odds = np.full(len(labels), intercept)
    for _ in range(settings.epochs):
        for feature in np.argsort(-np.abs(ratios), kind="stable")[
            : np.count_nonzero(ratios)
        ]:
            rows = np.flatnonzero(columns[feature] != 0)
            values = columns[feature, rows] * (VALUE_STEP * ratios[feature])
            probs = sigmoid(log_odds[rows])
            hessian = (probs * (1 - probs)) @ values**2
            linear_term = hessian * weights[feature] + (labels[rows] - probs) @ values
            new_weight = (
                np.sign(linear_term)
                * max(abs(linear_term) - settings.l1_penalty, 0)
                / (hessian + settings.l2_penalty)
            )
            step = (
                np.clip((new_weight - weights[feature]) * ratios[feature], -1, 1)
                / ratios[feature]
            )
            weights[feature] += step
            log_odds[rows] += step * values
        probs = sigmoid(log_odds)
        step = np.clip((labels - probs).sum() / (probs @ (1 - probs) + 1), -1, 1)
        intercept = intercept + float(step)
        log_odds = log_odds + step
    return weights, intercept
