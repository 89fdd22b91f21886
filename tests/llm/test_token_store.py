import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    to_sorted_tuples,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
    add_conflicting_columns,
)
from wakeline.errors import InputError
from wakeline.llm import corpus, pfor, queries
from wakeline.llm.token_store import read_token_store, write_token_store
from wakeline.llm.tokenising import BatchEncoder

BYTE_TOKENIZER = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0'sΣİé가7!.,😀\0\u0301",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(corpus.resolve_tokenizer_path(queries.TRAINING_TOKENIZER))
    )


@pytest.fixture(scope="module")
def encoder() -> BatchEncoder:
    return BatchEncoder(
        corpus.resolve_tokenizer_path(queries.TRAINING_TOKENIZER).read_text(
            encoding="utf-8"
        )
    )


@settings(deadline=None, database=None)
@given(
    st.integers(0, 1500),
    st.integers(0, 32),
    st.floats(0, 0.3),
    st.floats(1, 100),
    st.integers(0, 2**32),
)
def test_pfor_round_trips_arrays_and_slices(
    count, bits, outlier_fraction, percentile, seed
):
    rng = np.random.default_rng(seed)
    upper_bounds = np.where(rng.random(count) < outlier_fraction, 2**32, 2**bits)
    values = rng.integers(0, upper_bounds).astype(np.uint32)
    packed = pfor.encode(values, percentile)
    start, stop = sorted(rng.integers(0, count + 1, 2))
    assert np.array_equal(pfor.decode(packed), values)
    assert np.array_equal(pfor.decode(packed, start, stop), values[start:stop])


def test_sparse_outliers_do_not_increase_block_bit_width():
    values = np.random.default_rng(0).integers(40_000, 40_016, 25_600).astype(np.uint32)
    values[::100] = 2**32 - 1
    assert len(pfor.encode(values)) * 8 / len(values) < 5
    assert len(pfor.encode(values, percentile=100)) * 8 / len(values) > 32


def test_pfor_rejects_invalid_header_and_truncated_data():
    packed = pfor.encode(np.arange(1000))
    # Both inputs are deliberately corrupted.
    for corrupted in (b"JUNK" + packed[4:], packed[:-1]):
        with pytest.raises(ValueError):
            pfor.decode(corrupted)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert encoder.by_word
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoder_matches_tokenizer_for_european_characters_in_every_word_position(
    tokenizer, encoder
):
    text = " ".join(
        f"{c} {c}ab a{c}b AB{c} {c}{c}. e{c}," for c in map(chr, range(0x530))
    )
    for _ in ("new", "remembered"):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", [queries.TRAINING_TOKENIZER, BYTE_TOKENIZER])
def test_multi_file_store_round_trips_all_rows_with_contiguous_offsets(
    spark, tmp_path, name
):
    rows = (
        make_documents(generate_text(i, i) for i in range(200))
        + make_edge_case_documents()
    )
    tokenizer_path = corpus.resolve_tokenizer_path(name)
    write_token_store(
        add_conflicting_columns(table(spark, rows)),
        str(tmp_path),
        tokenizer_path,
        end_id=70_000,
        parts=8,
    )
    stored_rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path))

    assert len(list(tmp_path.glob("segments/*.parquet"))) > 4
    assert [row.doc_id for row in stored_rows] == [
        *sorted(r["doc_id"] for r in rows if r["doc_id"] is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]
    assert to_sorted_tuples(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ) == to_sorted_tuples(
        (
            row["doc_id"],
            [
                *reference_tokenizer.encode(
                    row["text"] or "", add_special_tokens=False
                ).ids,
                70_000,
            ],
        )
        for row in rows
    )


def test_token_blocks_returns_expected_checksums_for_sample_corpus(
    spark, fleet_tables, tokenizer
):
    expected, start = [], 0
    for row in sorted(corpus.read_documents(spark, fleet_tables).collect()):
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(queries.token_blocks(spark, fleet_tables).collect()) == expected


def test_empty_store_is_readable_and_missing_store_raises(spark, tmp_path):
    assert queries.round_trip_token_store(table(spark, [])).collect() == []
    with pytest.raises(InputError, match="not a finished token store"):
        read_token_store(spark, str(tmp_path))


def test_encoder_retains_under_20_mb_excluding_tokenizer():
    tokenizer_json = corpus.resolve_tokenizer_path(
        queries.TRAINING_TOKENIZER
    ).read_text(encoding="utf-8")
    BatchEncoder(tokenizer_json)
    tracemalloc.start()
    try:
        traced_encoder = BatchEncoder(tokenizer_json)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert traced_encoder.by_word and retained_bytes < 20 * 2**20
