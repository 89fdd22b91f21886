"""Pipeline that turns raw documents into the token files of a training mix.

    spark-submit corpus_pipeline.py TABLES STORE

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the corpus tables, and processes the full
output of the previous stage. All but the last return unmodified rows of ``docs`` and preserve every column, regardless
of its name. Empty input yields empty output in every stage, and no stage truncates text.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm import corpus, queries
from wakeline.llm.decontamination import drop_contaminated
from wakeline.llm.jaccard_join import JoinSettings, drop_near_duplicates
from wakeline.llm.mixing import mix, assign_round_robin_weights
from wakeline.session import get_session
from wakeline.sources.scratch import materialise


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more, using a classifier trained on the labelled corpus.

    Null text is scored as an empty string, and duplicate rows are either all kept or all dropped.
    """
    classifier = queries.train_toxicity_classifier(
        corpus.read_documents(spark, sf_dir), corpus.labels(spark, sf_dir)
    )
    return classifier.drop_toxic(docs, queries.SCORE_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping the smallest id in each connected component.

    Duplicate rows are reduced to one. Rows whose text is null or has no words are never grouped and are all kept.
    """
    return drop_near_duplicates(docs, JoinSettings(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that hold a benchmark item. Null and empty texts stay; repeated rows stay or go together."""
    return drop_contaminated(docs, corpus.read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that each source meets its target word count.

    Rows whose text is null or has no words are dropped, a null source is treated like any other source, and duplicate
    rows are counted separately.
    """
    return mix(
        docs,
        assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS),
        queries.TRAINING_MIX,
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write a token store and return each stored row's position in the token stream, length and CRC-32.

    Null or empty text is encoded as just the end token, duplicate rows are adjacent, and null ids sort last.
    """
    return queries.round_trip_token_store(docs, store)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared scratch space.

    Tokens are written to the new directory ``store``. If it is omitted, they last only until the application exits.
    """
    docs = corpus.read_documents(spark, sf_dir)
    stage_kwargs = {write_tokens: {"store": store}}
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {})))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into the token files of a training mix."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("store", help="the new folder for the token files")
    args = parser.parse_args()
    stored_df = run(get_session(), args.tables, args.store)
    stored_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
