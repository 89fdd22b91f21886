import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    TOXIC_WORDS,
    LABELS_SCHEMA,
    make_document,
    replace_words,
    to_sorted_tuples,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import pairwise_auc, get_executed_plan, settings, write_parquet
from wakeline.llm import corpus, queries
from wakeline.llm.additive_model import AdditiveModel, BoostingSettings
from wakeline.llm.labelled import sample_training_data
from wakeline.llm.quality import SIGNALS, QualityClassifier, compute_text_signals
from wakeline.llm.toxicity import ToxicityClassifier
from wakeline.partitioning import SHUFFLE_PARTITIONS, task_count

SCORING_QUERIES = [
    (queries.quality_scores, "quality", 5, 0),
    (queries.toxicity_scores, "toxic", 4, 2),
]


def make_labelled_corpus() -> tuple[list[dict], list[dict]]:
    """Return documents and labels. Every fifth text is toxic; every seventh is degraded with upper case and "!!"."""
    rng, texts = random.Random(9), []
    for doc_id in range(280):
        insults = {
            rng.randrange(40): rng.choice(TOXIC_WORDS)
            for _ in range(3 * (doc_id % 5 == 0))
        }
        text = replace_words(generate_text(doc_id, rng.randint(40, 120)), insults)
        texts.append(text if doc_id % 7 else text.upper().replace(" ", "!! "))
    label_rows = [
        {"doc_id": n, "quality": int(n % 7 != 0), "toxic": int(n % 5 == 0)}
        for n in range(len(texts))
    ]
    return make_documents(texts), label_rows


@pytest.mark.parametrize(("query", "label", "folds", "remainder"), SCORING_QUERIES)
def test_held_out_accuracy_on_sample_corpus(
    spark, large_fleet_tables, query, label, folds, remainder
):
    result = query(spark, large_fleet_tables).toPandas()
    assert len(result) == corpus.read_documents(spark, large_fleet_tables).count()
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == remainder
        for doc_id in result.doc_id
    ]
    assert (result.predicted == (result.score >= 0.3)).all()
    held_out = result[result.held_out].merge(
        corpus.labels(spark, large_fleet_tables).toPandas()
    )
    assert pairwise_auc(held_out.score, held_out[label]) > 0.97
    assert (held_out.predicted == held_out[label]).mean() > 0.97


@pytest.mark.parametrize(("query", "label", "folds", "remainder"), SCORING_QUERIES)
def test_scores_ignore_held_out_labels_sources_and_row_order(
    spark, tmp_path, query, label, folds, remainder
):
    def is_held_out(row: dict) -> bool:
        return zlib.crc32(str(row["doc_id"]).encode()) % folds == remainder

    def compute_scores(name: str, docs: list[dict], labels: list[dict]) -> list[tuple]:
        write_parquet(tmp_path / name / "documents.parquet", docs, DOCUMENTS_SCHEMA)
        write_parquet(tmp_path / name / "labels.parquet", labels, LABELS_SCHEMA)
        return to_sorted_tuples(query(spark, str(tmp_path / name)).collect())

    rows, label_rows = make_labelled_corpus()
    rows += make_edge_case_documents()
    flipped = [
        row | {label: 1 - row[label]} if is_held_out(row) else row for row in label_rows
    ]
    baseline = compute_scores("plain", rows, label_rows)
    assert baseline == compute_scores(
        "changed", [row | {"source": "x", "lang": "y"} for row in rows[::-1]], flipped
    )
    assert len(baseline) == len(rows) and all(
        0 <= score <= 1 for _, _, score, _ in baseline
    )


@pytest.mark.parametrize("classifier", [QualityClassifier, ToxicityClassifier])
def test_score_depends_only_on_text_and_preserves_other_columns(spark, classifier):
    rows, label_rows = make_labelled_corpus()
    docs = add_conflicting_columns(
        table(spark, rows + rows[:50] + make_edge_case_documents())
    )
    label_rows += [
        {"doc_id": row["doc_id"], "quality": 0, "toxic": 0}
        for row in make_edge_case_documents()
    ] + [{"doc_id": 1}]
    scored_df = classifier.train(
        docs, add_conflicting_columns(table(spark, label_rows, LABELS_SCHEMA))
    ).score(docs)
    result = scored_df.toPandas().fillna({"text": ""})
    assert scored_df.columns == docs.columns and set(result.label) == {"own label"}
    assert (result.groupby("text").score.nunique() == 1).all()


@pytest.mark.parametrize(
    ("classifier", "untrained"), [(QualityClassifier, 0.5), (ToxicityClassifier, 0.0)]
)
def test_handles_empty_and_single_class_training_data(spark, classifier, untrained):
    docs = table(spark, make_documents([None, "a text", "another text"]))
    empty_df = table(spark, [])
    labels = table(
        spark,
        ({"doc_id": n, "quality": 1, "toxic": 1} for n in range(3)),
        LABELS_SCHEMA,
    )
    untrained_model = classifier.train(empty_df, labels)
    assert untrained_model.score(empty_df).collect() == []
    assert {row.score for row in untrained_model.score(docs).collect()} == {untrained}
    assert all(
        0.5 < row.score <= 1
        for row in classifier.train(docs, labels).score(docs).collect()
    )


def test_detects_toxic_words_in_any_case_and_at_end_of_long_text(spark):
    rows, label_rows = make_labelled_corpus()
    classifier = ToxicityClassifier.train(
        table(spark, rows), table(spark, label_rows, LABELS_SCHEMA)
    )
    long_text = generate_text("new", 50_000)
    texts = [
        generate_text("new"),
        long_text,
        f"{TOXIC_WORDS[0].upper()}, {TOXIC_WORDS[1]}!",
        f"{long_text} {' '.join(TOXIC_WORDS)}",
    ]
    docs = add_conflicting_columns(table(spark, make_documents(texts)))
    non_toxic_df = classifier.drop_toxic(docs, 0.3).select("doc_id", "score")
    assert sorted(non_toxic_df.collect()) == [(0, "own score"), (1, "own score")]


def test_toxicity_generalises_across_languages_from_a_few_hundred_labels(
    spark, large_fleet_tables
):
    docs = corpus.read_documents(spark, large_fleet_tables)
    labels = corpus.labels(spark, large_fleet_tables)
    classifier = ToxicityClassifier.train(docs, labels.where("doc_id % 10 = 0"))
    held_out = (
        classifier.score(docs.join(labels.where("doc_id % 10 != 0"), "doc_id"))
        .drop("text")
        .toPandas()
    )
    assert pairwise_auc(held_out.score, held_out.toxic) > 0.93
    assert (held_out.score[held_out.toxic == 0] >= 0.3).mean() < 0.01


def test_training_sample_is_bounded_and_handles_conflicting_and_invalid_labels(spark):
    docs = table(
        spark,
        [*make_documents("abcde"), make_document(0, "z"), make_document(None, "y")],
    )
    label_rows = [
        (0, 1),
        (0, 0),
        (1, 1),
        (1, None),
        (2, 7),
        (3, 0),
        (3, 0),
        (None, 1),
        (99, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    assert sorted(sample_training_data(docs, labels, "toxic", 10).collect()) == [
        (0, 0.5, "a"),
        (1, 1, "b"),
        (3, 0, "d"),
    ]
    assert sample_training_data(docs, labels, "toxic", 2).count() == 2


def test_training_sample_partially_aggregates_texts_before_single_shuffle(spark):
    docs = table(
        spark,
        [
            *make_documents([None, "", "c"]),
            *[make_document(2, "b")] * 50,
            make_document(None, "y"),
        ],
    )
    labels = spark.createDataFrame(
        [(0, 1), (1, 0), (2, 1), (2, 0), (None, 1)], "doc_id long, toxic int"
    )
    with settings(spark, {SHUFFLE_PARTITIONS: str(task_count(spark))}):
        sample = sample_training_data(docs, labels, "toxic", 10)
        _, *shuffle_subplans = get_executed_plan(sample).split(
            "Exchange hashpartitioning"
        )
        assert len(shuffle_subplans) == 1 and "partial_min" in shuffle_subplans[0]
        assert sorted(sample.collect()) == [(0, 1, ""), (1, 0, ""), (2, 0.5, "b")]


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def fit_and_evaluate(pairs: int) -> tuple[AdditiveModel, float]:
        model = AdditiveModel.fit(
            features[:3000], labels[:3000], BoostingSettings(pairs=pairs)
        )
        return (
            model,
            ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean(),
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert model.terms[-1].features == (1, 3) and accuracy > 0.95
    assert fit_and_evaluate(pairs=0)[1] < 0.6


def test_text_signals_match_hand_computed_values():
    empty_signals, example_signals = compute_text_signals(
        pa.array(["", "Go 4 É.\n\nGo 4 É.\n# x"])
    )
    assert not empty_signals.any()
    assert dict(zip(SIGNALS, example_signals)) == pytest.approx(
        {
            **{
                "lower_share": 0.15,
                "upper_share": 0.2,
                "digit_share": 0.1,
                "space_share": 0.4,
            },
            **{
                "punctuation_share": 0.1,
                "symbol_share": 0.05,
                "characters": 20,
                "words": 8,
                "mean_word_length": 1.5,
            },
            **{
                "short_word_share": 1,
                "long_word_share": 0,
                "distinct_word_share": 5 / 8,
            },
            **{"distinct_trigram_share": 5 / 6, "lines": 3, "words_per_line": 8 / 3},
            **{"distinct_line_share": 2 / 3, "finished_line_share": 2 / 3},
        }
    )


def test_quality_term_ranges_reflect_feature_importance(spark):
    rows, label_rows = make_labelled_corpus()
    ranges = QualityClassifier.train(
        table(spark, rows), table(spark, label_rows, LABELS_SCHEMA)
    ).term_ranges()
    assert ranges["upper_share"] > 3 * ranges["words"] and ranges["digit_share"] == 0
