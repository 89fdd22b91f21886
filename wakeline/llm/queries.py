"""Queries that run each corpus operator on a full table with production settings. All take (spark, tables_dir)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from wakeline.llm import corpus
from wakeline.llm.decontamination import flag_contaminated
from wakeline.llm.embedding_dedup import RangeJoinSettings, find_embedding_groups
from wakeline.llm.jaccard_join import JoinSettings, find_jaccard_groups
from wakeline.llm.labelled import Holdout
from wakeline.llm.mixing import (
    PLAN_COLUMNS,
    MixSettings,
    plan_mix,
    assign_round_robin_weights,
)
from wakeline.llm.personal_data import RECOGNISERS, find_personal_data
from wakeline.llm.quality import QualityClassifier
from wakeline.llm.secret_scan import RULE_KINDS, find_secrets
from wakeline.llm.sharding import assign_shards, exact_duplicate_link_keys
from wakeline.llm.token_store import read_token_store, write_token_store
from wakeline.llm.toxicity import ToxicityClassifier
from wakeline.sources.scratch import new_scratch_path

SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"
TRAINING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
NUM_SHARDS = 40
SCORE_THRESHOLD = 0.3
QUALITY_HOLDOUT = Holdout(folds=5, remainder=0)
TOXICITY_HOLDOUT = Holdout(folds=4, remainder=2)
SOURCE_WEIGHTS = (5, 2, 1)
TRAINING_MIX = MixSettings(share=1.5, max_passes=2)


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 85% Jaccard similarity of 4-word shingles."""
    return find_jaccard_groups(
        corpus.read_documents(spark, tables_dir),
        JoinSettings(shingle_words=4, percent=85),
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document counts and a digest of fixed-rule matches, plus all spans including random strings."""
    scanned = find_secrets(
        corpus.read_documents(spark, tables_dir),
        corpus.resolve_tokenizer_path(SECRET_VOCABULARY),
    )
    return _build_span_report(scanned, "secrets", RULE_KINDS)


def token_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's position, length and checksum, read back from a newly written token store."""
    return round_trip_token_store(corpus.read_documents(spark, tables_dir))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by row count, co-locating exact duplicates.

    ``size`` is the record size in bytes, including a 16-byte header. ``grown_shard`` is null because balancing by row
    count does not guarantee where a document is placed when a shard is added.
    """
    content = coalesce("text", lit("")).cast("binary")
    records = corpus.read_documents(spark, tables_dir).select(
        "doc_id",
        (length(content).cast("long") + 16).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        exact_duplicate_link_keys().alias("links"),
    )
    assigned = assign_shards(records, NUM_SHARDS, col("links"))
    return assigned.drop("links").withColumn("grown_shard", lit(None).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained with 20% of the documents held out."""
    docs = corpus.read_documents(spark, tables_dir)
    labels = corpus.labels(spark, tables_dir)
    classifier = QualityClassifier.train(
        docs, labels.filter(~QUALITY_HOLDOUT.contains_row())
    )
    return _build_score_report(classifier.score(docs), QUALITY_HOLDOUT)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the PII kinds marked ``certain``, plus the spans of all kinds."""
    certain_kinds = [
        recogniser.kind for recogniser in RECOGNISERS if recogniser.certain
    ]
    return _build_span_report(
        find_personal_data(corpus.read_documents(spark, tables_dir)),
        "personal_data",
        certain_kinds,
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: whether it holds benchmark items, and where the closest one is."""
    return flag_contaminated(
        corpus.read_documents(spark, tables_dir),
        corpus.read_benchmark(spark, tables_dir),
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each vector to a near-duplicate group at a cosine similarity threshold of 0.9."""
    return find_embedding_groups(
        corpus.read_embeddings(spark, tables_dir), RangeJoinSettings(min_cosine=0.9)
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix of 1.5 times the corpus, with source weights 5, 2, 1."""
    docs = corpus.read_documents(spark, tables_dir).select("doc_id", "source", "text")
    return plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), TRAINING_MIX
    ).select("doc_id", *PLAN_COLUMNS)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained with 25% of the documents held out."""
    docs = corpus.read_documents(spark, tables_dir)
    return _build_score_report(
        train_toxicity_classifier(docs, corpus.labels(spark, tables_dir)).score(docs),
        TOXICITY_HOLDOUT,
    )


def train_toxicity_classifier(docs: DataFrame, labels: DataFrame) -> ToxicityClassifier:
    """Train the production toxicity classifier, reserving the holdout set for evaluation."""
    return ToxicityClassifier.train(
        docs, labels.filter(~TOXICITY_HOLDOUT.contains_row())
    )


def round_trip_token_store(docs: DataFrame, store_dir: str | None = None) -> DataFrame:
    """Write a token store (to scratch space by default) and read back each document's position, length and checksum."""
    store_dir = store_dir or new_scratch_path(docs.sparkSession, "tokens")
    write_token_store(
        docs, store_dir, corpus.resolve_tokenizer_path(TRAINING_TOKENIZER), EOS_TOKEN_ID
    )
    return (
        read_token_store(docs.sparkSession, store_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def _build_score_report(scored: DataFrame, holdout: Holdout) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        holdout.contains_row().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _build_span_report(
    scanned: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col(spans_col)).alias("spans"),
    )
