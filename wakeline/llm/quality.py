"""Classify text quality with an additive model over character, word and line signals."""

import sys
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from wakeline.llm.additive_model import AdditiveModel, BoostingSettings
from wakeline.llm.characters import (
    Characters,
    iter_batch_slices,
    lengths_to_offsets,
    spaced_alphabet,
)
from wakeline.llm.corpus import sanitise_text
from wakeline.llm.labelled import sample_training_data
from wakeline.llm.workers import prepare_workers
from wakeline.sources.scratch import scratch_scope

CHARACTER_CLASSES = ("lower", "upper", "digit", "space", "punctuation", "symbol")
SIGNALS = (
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "characters",
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "distinct_trigram_share",
    "lines",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)
SHORT_WORD, LONG_WORD = 3, 15
PROSE_PUNCTUATION = ".,;:?!'\"()-’“”…。，"
SENTENCE_TERMINATORS = tuple('.?!"”。')


@dataclass(frozen=True)
class QualityClassifier:
    model: AdditiveModel

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 50_000,
        settings: BoostingSettings = BoostingSettings(),
    ) -> "QualityClassifier":
        """Train a model to predict ``labels.quality`` from text, using at most ``max_training_rows`` documents.

        Signals are computed on the executors and collected for boosting without the texts. See
        ``sample_training_data`` for how null, duplicate and tied labels are handled. With no labels (for example, an
        empty table), every score is 0.5.
        """
        prepare_workers(docs.sparkSession)

        @arrow_udf("array<double>")
        def signals_udf(texts: pa.Array) -> pa.Array:
            return pa.array(list(compute_text_signals(texts)), pa.list_(pa.float64()))

        with scratch_scope(docs.sparkSession):
            sample = sample_training_data(docs, labels, "quality", max_training_rows)
            sample = (
                sample.select("doc_id", "label", signals_udf("text").alias("signals"))
                .toArrow()
                .sort_by("doc_id")
            )
        signals = (
            sample["signals"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(SIGNALS))
        )
        return cls(AdditiveModel.fit(signals, sample["label"].to_numpy(), settings))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of good quality, computed from the full ``text`` only and without a shuffle.

        Null text is scored as an empty string, and identical texts get identical scores. An existing ``score`` column
        is overwritten; all other columns are preserved, including nulls. Empty input produces empty output.
        """
        prepare_workers(docs.sparkSession)
        return docs.withColumn("score", self._probability(sanitise_text()))

    def term_ranges(self) -> dict[str, float]:
        """Return the range of log-odds contributions for each signal or signal pair, in descending order."""
        ranges = {
            " x ".join(SIGNALS[i] for i in term.features): float(np.ptp(term.table))
            for term in self.model.terms
        }
        return dict(sorted(ranges.items(), key=lambda item: -item[1]))

    def _probability(self, text: Column) -> Column:
        @arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            return pa.array(self.model.probabilities(compute_text_signals(texts)))

        return score_udf(text)


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``SIGNALS`` per text. Ratios and means with a zero denominator are 0."""
    return np.concatenate(
        [
            _compute_batch_signals(texts[batch].to_pylist())
            for batch in iter_batch_slices(texts)
        ]
    )


def _compute_batch_signals(texts: list[str]) -> np.ndarray:
    characters = Characters.of(texts)
    words = characters.words(spaced_alphabet())
    trigrams = words.shingles(3)
    line_counts, distinct_line_counts, terminated_line_counts = np.array(
        [_count_lines(text) for text in texts]
    ).T
    class_counts = _count_character_classes(characters)
    lengths = class_counts.sum(axis=1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return _safe_divide(
            np.diff(lengths_to_offsets(values)[words.offsets]), words.counts
        )

    signals = {
        **{
            f"{name}_share": _safe_divide(counts, lengths)
            for name, counts in zip(CHARACTER_CLASSES, class_counts.T)
        },
        "characters": lengths,
        "words": words.counts,
        "mean_word_length": mean_over_words(words.letters),
        "short_word_share": mean_over_words(words.letters <= SHORT_WORD),
        "long_word_share": mean_over_words(words.letters >= LONG_WORD),
        "distinct_word_share": _safe_divide(np.diff(words.distinct()[1]), words.counts),
        "distinct_trigram_share": _safe_divide(
            np.diff(trigrams.distinct()[1]), trigrams.counts
        ),
        "lines": line_counts,
        "words_per_line": _safe_divide(words.counts, line_counts),
        "distinct_line_share": _safe_divide(distinct_line_counts, line_counts),
        "finished_line_share": _safe_divide(terminated_line_counts, line_counts),
    }
    return np.column_stack([signals[name] for name in SIGNALS])


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.maximum(denominators, 1)


def _count_lines(text: str) -> tuple[int, int, int]:
    """Return the total, distinct and sentence-terminated counts of non-blank lines."""
    lines = list(filter(None, map(str.strip, text.split("\n"))))
    return (
        len(lines),
        len(set(lines)),
        sum(line.endswith(SENTENCE_TERMINATORS) for line in lines),
    )


def _count_character_classes(characters: Characters) -> np.ndarray:
    lengths = np.diff(characters.offsets)
    num_classes = len(CHARACTER_CLASSES)
    bin_ids = np.repeat(
        np.arange(len(lengths)) * num_classes, lengths
    ) + _build_character_class_table().take(characters.codes)
    counts = np.bincount(bin_ids, minlength=len(lengths) * num_classes).reshape(
        -1, num_classes
    )
    counts[
        :, CHARACTER_CLASSES.index("space")
    ] -= 1  # Exclude the newline appended to each text.
    return counts


@cache
def _build_character_class_table() -> np.ndarray:
    class_by_category = {"L": "lower", "M": "lower", "N": "digit"}

    def classify(character: str) -> str:
        if character.isspace():
            return "space"
        if character in PROSE_PUNCTUATION:
            return "punctuation"
        return (
            "upper"
            if character.isupper()
            else class_by_category.get(category(character)[0], "symbol")
        )

    return np.fromiter(
        (
            CHARACTER_CLASSES.index(classify(chr(code)))
            for code in range(sys.maxunicode + 1)
        ),
        np.uint8,
    )
