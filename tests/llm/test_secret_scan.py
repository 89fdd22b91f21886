"""All keys, passwords and digests in this module are synthetic test data."""

import hashlib
import random
import re
import string

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    to_sorted_tuples,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, write_parquet
from wakeline.llm import corpus, queries
from wakeline.llm.secret_scan import find_secrets

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def by_the_rules(row: dict) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, row["text"] or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(rule_index == span_rule for _, span_rule, _ in spans)
        for rule_index in range(len(RULES))
    ]
    return (
        row["doc_id"],
        *counts,
        hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def find_random_strings(spark, texts: list[str]) -> list[list[str]]:
    secrets_df = find_secrets(
        table(spark, make_documents(texts)),
        corpus.resolve_tokenizer_path(queries.SECRET_VOCABULARY),
    )
    return [
        [
            row.text[span.start : span.end]
            for span in row.secrets
            if span.kind == "random"
        ]
        for row in secrets_df.orderBy("doc_id").collect()
    ]


def test_secret_scan_matches_regex_reference(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "Token",
        "API_key",
        "apikey",
        "paſſword",
        "passwd",
        "=",
        ":",
        " ",
        " ",
        "'",
        '"',
        "😀",
        "AKIA",
        "\n",
    ]
    fragments += [
        "secret=",
        "1234567",
        "ABCDEF12",
        "ABC",
        "0123456789abcdef",
        "0123456789abcde",
        "f",
        ".",
    ]
    rows = (
        make_documents("".join(rng.choices(fragments, k=60)) for _ in range(400))
        + make_edge_case_documents()
    )
    write_parquet(tmp_path / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    actual = queries.secret_scan(spark, str(tmp_path)).collect()
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(
        map(by_the_rules, rows)
    )
    assert all(
        sum(row[column] for row in actual) > 10
        for column in ("n_assign", "n_access", "n_hex")
    )
    for row in actual:
        base_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("random")
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_detects_random_keys_without_matching_rule_even_at_end_of_long_text(spark):
    rng = random.Random(3)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 60))
        )
        for _ in range(200)
    ]
    texts = [
        f"{generate_text(0, 30_000)} é {keys[0]}",
        *(f"😀 use {key}." for key in keys[1:]),
    ]
    hits = [
        spans == [key] for spans, key in zip(find_random_strings(spark, texts), keys)
    ]
    assert hits[0] and sum(hits) >= 196


def test_detects_single_case_random_keys_but_not_long_words(spark):
    rng = random.Random(4)
    for letters in (string.ascii_lowercase, string.ascii_uppercase):
        keys = [
            template.format("".join(rng.choices(letters, k=32)))
            for template in ("{}", "{}42", "sk-{}") * 100
        ]
        detected = find_random_strings(spark, [f"Bearer {key}" for key in keys])
        assert sum(spans == [key] for spans, key in zip(detected, keys)) >= 0.9 * len(
            keys
        )
    words = [
        "internationalization",
        "antidisestablishmentarianism",
        "getelementsbyclassname2",
    ]
    words += [
        "x/y/z/1/2/3/configuration",
        "INTERNATIONALIZATION",
        "MAX_AUTHENTICATION_ATTEMPTS",
    ]
    assert not any(find_random_strings(spark, words))


def test_digests_identifiers_and_long_words_are_not_flagged_as_random(spark):
    texts = [
        hashlib.sha256(b"a").hexdigest().upper(),
        f"org/repo/commit/{hashlib.sha1(b'a').hexdigest()}",
        "id 3f2b8c1e-9d4a-4e7b-a1c6-0f5e8d7c6b5a",
        'integrity="sha256-Xq7Zk2Lp9Vw4Rt8Yb3Nc6Md1Jh5Gf0Ks+Ae/Uo2Ii4="',
        "checksum: Xq7Zk2Lp9Vw4Rt8Yb3Nc6Md1",
        "AbstractSingletonProxyFactoryBean parseHTTPResponseHeadersV2 MAX_BUFFER_SIZE_IN_BYTES",
        "/usr/lib/x86_64-linux-gnu/libexample Donaudampfschifffahrtsgesellschaft",
        "convert2string4display2users",
        "=" * 80 + "-" * 80,
    ]
    assert find_random_strings(spark, texts) == [[]] * len(texts)


def test_preserves_other_columns_without_shuffle_and_handles_empty_input(
    spark, fleet_tables
):
    vocabulary_path = corpus.resolve_tokenizer_path(queries.SECRET_VOCABULARY)
    docs_df = add_conflicting_columns(corpus.read_documents(spark, fleet_tables))
    secrets_df = find_secrets(docs_df, vocabulary_path)
    assert (
        secrets_df.columns == docs_df.columns
        and "Exchange" not in get_executed_plan(secrets_df)
    )
    assert secrets_df.filter("size(secrets) > 0").first().key == "own key"
    assert find_secrets(table(spark, []), vocabulary_path).collect() == []
