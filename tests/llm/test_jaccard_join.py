import random
import re

import pytest

from tests.llm.support import (
    make_document,
    replace_words,
    to_sorted_tuples,
    brute_force_components,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql
from wakeline.errors import InputError
from wakeline.llm import corpus, frames, queries, queries_sql
from wakeline.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_jaccard_groups,
)


def brute_force_groups(rows: list[dict], settings: JoinSettings) -> list[tuple]:
    def extract_shingles(text: str | None) -> set[tuple]:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - settings.shingle_words + 1, 1) if words else 0)
        return {
            tuple(words[start : start + settings.shingle_words]) for start in starts
        }

    def are_linked(i: int, j: int) -> bool:
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and 100 * overlap >= settings.percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    shingle_sets = [extract_shingles(row["text"]) for row in rows]
    ids = [row["doc_id"] for row in rows]
    groups = brute_force_components(ids, are_linked)
    return to_sorted_tuples(
        (doc_id, len(shingles), min_id, degree)
        for doc_id, shingles, (degree, min_id) in zip(ids, shingle_sets, groups)
    )


def make_near_duplicate_texts() -> list[str]:
    """Return clusters of edited copies, a chain of overlapping windows, templated texts and footer-dominated texts."""
    rng = random.Random(1)
    edited_copies = [
        replace_words(
            generate_text(cluster, 90),
            {
                rng.randrange(90): f"w{rng.randrange(3)}"
                for _ in range(rng.randrange(4))
            },
        )
        for cluster in range(6)
        for _ in range(4 + 8 * cluster)
    ]
    overlapping = [
        " ".join(generate_text("drift", 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    templated = [f"{generate_text('template')} ticket {i}" for i in range(30)]
    footer_heavy = [
        f"{generate_text(f'own {i // 2}', 1 + i // 2)} {generate_text('footer', 70)}"
        for i in range(24)
    ]
    texts = [
        *edited_copies,
        *overlapping,
        *templated,
        *footer_heavy,
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(4, 85),
        JoinSettings(5, 80, tile_rows=7),
        JoinSettings(2, 40, tile_entries=900),
    ],
)
def test_links_and_components_match_brute_force(spark, settings):
    rows = make_documents(make_near_duplicate_texts()) + make_edge_case_documents()
    rows.append(
        make_document(
            7000, replace_words(generate_text("long", 40_000), {39_999: "end"})
        )
    )
    actual = find_jaccard_groups(
        add_conflicting_columns(table(spark, rows)), settings
    ).collect()
    assert to_sorted_tuples(actual) == brute_force_groups(rows, settings)


def test_query_matches_brute_force_on_sample_corpus_without_broadcast(
    spark, fleet_tables, monkeypatch
):
    monkeypatch.setattr(frames, "LOOKUP_BROADCAST_BYTES", -1)
    rows = corpus.read_documents(spark, fleet_tables).toArrow().to_pylist()
    actual = queries.jaccard_join(spark, fleet_tables)
    assert to_sorted_tuples(actual.collect()) == brute_force_groups(
        rows, JoinSettings(4, 85)
    )
    assert_same_rows(actual, run_sql(queries_sql.JACCARD_JOIN, fleet_tables))


def test_links_pair_at_threshold_but_not_just_below(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 3))

    docs = table(
        spark,
        make_documents(
            [
                make_text("a", 100),
                make_text("a", 85),
                make_text("b", 100),
                make_text("b", 84),
            ]
        ),
    )
    actual = sorted(find_jaccard_groups(docs, JoinSettings(4, 85)).collect())
    assert actual == [(0, 100, 0, 1), (1, 85, 0, 1), (2, 100, 2, 0), (3, 84, 3, 0)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    null_id_rows = [
        make_document(None, generate_text("unnamed", 200) + suffix)
        for suffix in ("", "", " more")
    ]
    near_duplicates = [
        make_document(3, generate_text(1, 200)),
        make_document(2, generate_text(1, 200) + " more"),
        make_document(None, generate_text(1, 200)),
    ]
    docs = add_conflicting_columns(
        table(spark, make_edge_case_documents() + near_duplicates + null_id_rows)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = [2, -5, *range(9001, 9009), 9008, 2**63 - 1, None, None, None]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "key").collect()
    ) == to_sorted_tuples((i, "own key") for i in expected_ids)


@pytest.mark.parametrize("texts", [[], [None, ""], ["alone"]])
def test_keeps_all_rows_when_there_are_no_duplicates(spark, texts):
    assert drop_near_duplicates(table(spark, make_documents(texts))).count() == len(
        texts
    )


def test_rejects_zero_threshold():
    with pytest.raises(InputError):
        JoinSettings(percent=0)
