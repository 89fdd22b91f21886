import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    BENCHMARK_SCHEMA,
    make_document,
    replace_words,
    to_sorted_tuples,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
    add_conflicting_columns,
)
from wakeline.llm import corpus, queries
from wakeline.llm.characters import splitmix64_finalise
from wakeline.llm.decontamination import (
    SearchSettings,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from wakeline.llm.simhash import HammingIndex, compute_fingerprints

BENCHMARK_ITEMS = [generate_text(f"item {i}", 12 + 4 * i) for i in range(12)]


def items(spark, texts=BENCHMARK_ITEMS):
    return table(
        spark,
        ({"item_id": item_id, "text": text} for item_id, text in enumerate(texts)),
        BENCHMARK_SCHEMA,
    )


def max_window_similarity(text: str, item: str) -> float:
    """Return the maximum weighted Jaccard similarity between the item and any same-length window of the text."""

    def compute_shingle_weights(words: list[str]) -> Counter:
        counts = Counter(zip(words, words[1:], words[2:]))
        return Counter(
            {
                shingle: count * len("".join(shingle))
                for shingle, count in counts.items()
            }
        )

    words, item_words = (re.findall(r"\w+", value.lower()) for value in (text, item))
    item_shingles = compute_shingle_weights(item_words)
    size = len(item_words)
    windows = (
        compute_shingle_weights(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    )
    similarities = (
        (window & item_shingles).total() / (window | item_shingles).total()
        for window in windows
    )
    return max(similarities) if compute_shingle_weights(words) & item_shingles else 0


@pytest.mark.parametrize("radius", [0, 5, 6, 17, 20])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 300, dtype=np.uint64)
    classes = rng.integers(0, 3, 300)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + i % 2])
        for i in range(300)
    ]
    probes = indexed ^ np.array(flip_masks, np.uint64)
    is_match = (np.bitwise_count(probes[:, None] ^ indexed) <= radius) & (
        classes[:, None] == classes
    )
    actual = HammingIndex(indexed, classes, radius).within_radius(probes, classes)
    assert is_match.sum() >= 150 and np.array_equal(actual[:2], np.nonzero(is_match))


def test_sliding_fingerprints_match_per_window_computation():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 500, dtype=np.uint64)
    weights = rng.integers(1, 30, 500)
    starts = rng.integers(0, 470, 20)
    stops = starts + rng.integers(1, 30, 20)
    for actual, start, stop in zip(
        compute_fingerprints(hashes, weights, starts, stops), starts, stops
    ):
        window_weights, mixed_hashes = weights[start:stop], splitmix64_finalise(
            hashes[start:stop]
        )
        assert actual == sum(
            1 << bit
            for bit in range(64)
            if 2 * window_weights[(mixed_hashes >> bit) & 1 == 1].sum()
            > window_weights.sum()
        )


def test_batched_search_for_edited_copies_matches_brute_force(spark):
    rng = random.Random(8)
    copies = [
        replace_words(item, {rng.randrange(12): "changed" for _ in range(n)})
        for item in BENCHMARK_ITEMS
        for n in range(5)
    ]
    texts = [
        f"{generate_text(n, n % 7 * 5)} {copy} {generate_text(-n, n % 3 * 9)}"
        for n, copy in enumerate(copies)
    ]
    texts += [
        " ".join(BENCHMARK_ITEMS[11].split()[4:]),
        f"{generate_text(1)} {' '.join(BENCHMARK_ITEMS[0].split()[:6])} {generate_text(2)}",
    ]
    expected = {
        (d, i): max_window_similarity(text, item)
        for d, text in enumerate(texts)
        for i, item in enumerate(BENCHMARK_ITEMS)
    }
    expected = {
        pair: similarity for pair, similarity in expected.items() if similarity >= 0.6
    }

    def search(settings: SearchSettings) -> dict:
        matches = find_benchmark_matches(
            table(spark, make_documents(texts)), items(spark), settings
        ).collect()
        return {(row.doc_id, row.item_id): row.similarity for row in matches}

    assert search(SearchSettings(radius=64, lot_characters=2000)) == expected
    matches = search(SearchSettings())
    assert (
        {pair for pair in expected if expected[pair] >= 0.8}
        <= set(matches)
        <= set(expected)
    )
    assert len(matches) >= 0.9 * len(expected)


@pytest.mark.parametrize("settings", [SearchSettings(), SearchSettings(radius=0)])
def test_finds_all_edited_or_partial_copies_meeting_similarity_threshold(
    spark, settings
):
    # The benchmark items and their corrupted copies are synthetic test data.
    rng = random.Random(9)
    item_texts = [generate_text(f"short {i}", 12 + i % 9) for i in range(200)]
    copies = [
        replace_words(item, {rng.randrange(12): "changed"}) for item in item_texts
    ]
    copies += [" ".join(item.split()[3:]) for item in item_texts]
    texts = [
        f"{generate_text(n, n % 4 * 5)} {copy} {generate_text(-n, n % 3 * 9)}"
        for n, copy in enumerate(copies)
    ]
    expected = {
        (n, n % 200): max_window_similarity(text, item_texts[n % 200])
        for n, text in enumerate(texts)
    }
    expected = {
        pair: similarity for pair, similarity in expected.items() if similarity >= 0.6
    }
    matches = find_benchmark_matches(
        table(spark, make_documents(texts)), items(spark, item_texts), settings
    ).collect()
    assert len(matches) == len(expected) > 300
    assert {(row.doc_id, row.item_id): row.similarity for row in matches} == expected


def test_locates_copy_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    prefix = f"😀 {generate_text(0, 50_000)} “"
    copy = "ÜBER " + BENCHMARK_ITEMS[3].upper().replace(" ", " — ").rstrip(".")
    docs = table(spark, make_documents([f"{prefix}{copy}” {BENCHMARK_ITEMS[1]}"]))
    (actual,) = flag_contaminated(
        docs, items(spark, [BENCHMARK_ITEMS[1], f"über {BENCHMARK_ITEMS[3]}"])
    ).collect()
    assert actual == (0, True, 2, 1.0, 1, len(prefix), len(prefix) + len(copy))


def test_query_flags_only_documents_containing_a_benchmark_item(spark, fleet_tables):
    def normalise(text: str) -> str:
        return " {} ".format(" ".join(re.findall(r"[^\W_]+", text.lower())))

    item_texts = [
        normalise(row.text)
        for row in corpus.read_benchmark(spark, fleet_tables).collect()
    ]
    texts = {
        row.doc_id: normalise(row.text)
        for row in corpus.read_documents(spark, fleet_tables).collect()
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in item_texts)
    }
    result = queries.benchmark_contamination(spark, fleet_tables).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert (
        len(result) == len(texts) and exact_match_ids and exact_match_ids <= flagged_ids
    )
    assert all(
        max(max_window_similarity(texts[doc_id], item) for item in item_texts) >= 0.6
        for doc_id in flagged_ids - exact_match_ids
    )


def test_handles_edge_case_inputs_and_conflicting_columns(spark):
    contaminated_rows = [
        make_document(None, BENCHMARK_ITEMS[0]),
        make_document(9008, BENCHMARK_ITEMS[0]),
        *[make_document(1, "Two, words")] * 2,
    ]
    clean_rows = [*make_edge_case_documents(), make_document(2, "not just two words")]
    docs = add_conflicting_columns(table(spark, clean_rows + contaminated_rows))
    edge_case_items = [
        (None, BENCHMARK_ITEMS[0]),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "two words"),
        (4, "two words"),
    ]
    benchmark = add_conflicting_columns(
        spark.createDataFrame(edge_case_items, "item_id long, text string")
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert to_sorted_tuples(row[:2] for row in clean_df.collect()) == to_sorted_tuples(
        (r["doc_id"], r["text"]) for r in clean_rows
    )
    assert Counter(
        flag_contaminated(docs, benchmark).select("contaminated", "n_items").collect()
    ) == {
        (True, 1): len(contaminated_rows),
        (False, 0): len(clean_rows),
    }


def test_empty_tables_have_no_matches(spark):
    assert flag_contaminated(table(spark, []), items(spark)).collect() == []
    assert drop_contaminated(
        table(spark, make_documents(BENCHMARK_ITEMS)), items(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
    assert (
        drop_contaminated(
            table(spark, make_documents([None, ""])), items(spark)
        ).count()
        == 2
    )
