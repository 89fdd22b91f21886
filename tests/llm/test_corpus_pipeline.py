from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    TOXIC_WORDS,
    LABELS_SCHEMA,
    make_document,
    replace_words,
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import write_parquet
from wakeline.llm import corpus
from wakeline.llm.token_store import read_token_store
from wakeline.sources.scratch import materialise

BENCHMARK_ITEM = generate_text("benchmark item", 30)
TOXIC = set(range(0, 200, 4))
COPIES = {300, 301}
LEAKS = {400}


def write_tables(
    tables_dir, docs: list[dict], labels: list[dict], benchmark_items: list[dict]
) -> str:
    write_parquet(tables_dir / "documents.parquet", docs, DOCUMENTS_SCHEMA)
    write_parquet(tables_dir / "labels.parquet", labels, LABELS_SCHEMA)
    write_parquet(tables_dir / "benchmark.parquet", benchmark_items, BENCHMARK_SCHEMA)
    return str(tables_dir)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    insults = dict(zip((5, 25, 45), TOXIC_WORDS))
    docs = [
        make_document(
            n,
            replace_words(generate_text(n, 80 + n), insults if n in TOXIC else {}),
            f"source {n % 3}",
        )
        for n in range(200)
    ]
    docs += [
        make_document(300, docs[1]["text"]),
        make_document(301, replace_words(docs[2]["text"], {40: "changed"})),
    ]
    docs += [
        make_document(
            400, f"{generate_text(400)} {BENCHMARK_ITEM} {generate_text(401)}"
        ),
        *make_edge_case_documents(),
    ]
    labels = [{"doc_id": n, "toxic": int(n in TOXIC)} for n in range(150)]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        docs,
        labels,
        [{"item_id": 1, "text": BENCHMARK_ITEM}],
    )


def test_each_stage_processes_previous_stage_output(spark, tables, tmp_path):
    results = [add_conflicting_columns(corpus.read_documents(spark, tables))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], tables)))
    raw, non_toxic, deduplicated, decontaminated, mixed, tokenised = (
        Counter(row.doc_id for row in df.collect()) for df in results
    )

    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    assert set(results[-2].collect()) <= set(results[0].collect())
    assert raw - non_toxic == Counter(TOXIC)
    assert non_toxic - deduplicated == Counter([*COPIES, 9007, 9007])
    assert deduplicated - decontaminated == Counter(LEAKS)
    assert mixed <= decontaminated + decontaminated and mixed != decontaminated
    assert tokenised == mixed
    end_to_end_df = corpus_pipeline.run(spark, tables, str(tmp_path))
    assert to_sorted_tuples(end_to_end_df.collect()) == to_sorted_tuples(
        results[-1].collect()
    )
    assert read_token_store(spark, str(tmp_path)).count() == mixed.total()


def test_empty_tables_produce_empty_store(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).collect() == []
    )
