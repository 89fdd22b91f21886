"""Tests for PII detection. All addresses, accounts and numbers here are synthetic or are published examples."""

import hashlib
import random
import re

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    to_sorted_tuples,
    make_documents,
    make_edge_case_documents,
    table,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, write_parquet
from wakeline.llm import corpus, queries
from wakeline.llm.personal_data import find_personal_data


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def by_the_rules(row: dict) -> tuple:
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, row["text"] or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in RULES.items()
    ]
    return (
        row["doc_id"],
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def find_pii_spans(spark, *texts: str) -> list[list]:
    rows = sorted(find_personal_data(table(spark, make_documents(texts))).collect())
    assert all(
        row.text[span.start : span.end] == span.value
        for row in rows
        for span in row.personal_data
    )
    return [row.personal_data for row in rows]


def test_rule_based_pii_types_match_reference_regexes(spark, tmp_path, fleet_tables):
    rng = random.Random(4)
    fragments = [
        "a",
        "_b",
        "@",
        "x@y.z",
        ".",
        ".",
        " ",
        "-",
        "+",
        "+4",
        "(",
        ")",
        "😀",
        "é",
        "\n",
        "0",
        "1.2",
        "255",
        "256",
    ]
    fragments += [
        "10.0.0.",
        "00255",
        "4111 1111 1111 1111",
        "5555",
        "99999999999999999999999",
    ]
    rows = (
        make_documents("".join(rng.choices(fragments, k=70)) for _ in range(600))
        + make_edge_case_documents()
    )
    rows += corpus.read_documents(spark, fleet_tables).toArrow().to_pylist()
    write_parquet(tmp_path / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    actual = queries.personal_data(spark, str(tmp_path)).collect()
    assert to_sorted_tuples(row[:6] for row in actual) == to_sorted_tuples(
        map(by_the_rules, rows)
    )
    assert all(sum(row[f"n_{kind}"] for row in actual) > 50 for kind in RULES)


def test_other_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "pay to DE89370400440532013001 today": [],
        "amex card 3782 822463 10005": ["short_card"],
        "amex card 3782 822463 10006": [],
        "we counted 378282246310005 grains": [],
        "her SSN is 219-09-9999": ["ssn"],
        "her SSN is 666-09-9999": [],
        "part 219-09-9999": [],
        "call (212) 555-0142": ["local_phone"],
        "call about order 212-555-0142": [],
        "call +1 (212) 555-0142": ["phone"],
    }
    assert [
        [span.kind for span in spans] for spans in find_pii_spans(spark, *cases)
    ] == list(cases.values())


def test_context_adjusts_score_but_never_drops_rule_based_match(spark):
    spans_per_text = find_pii_spans(
        spark,
        "Host 10.2.3.4",
        "at 10.2.3.4",
        "version 10.2.3.4",
        f"host {'far ' * 12}10.2.3.4",
    )
    assert [span.score for (span,) in spans_per_text] == [0.95, 0.6, 0.35, 0.6]


def test_handles_long_runs_and_many_matches_without_truncation(spark):
    spans_per_text = find_pii_spans(
        spark,
        "a" * 500_000 + " b@c.de",
        "1 " * 100_000,
        "7" * 300_000,
        "a@b" + ".c" * 50_000,
    )
    assert [len(spans) for spans in spans_per_text] == [1, 0, 0, 1]
    assert len(find_pii_spans(spark, "é a@b.cd" * 10_000)[0]) == 10_000


def test_runs_as_native_projection_and_preserves_other_columns(spark, fleet_tables):
    docs = add_conflicting_columns(corpus.read_documents(spark, fleet_tables))
    result = find_personal_data(docs)
    assert result.columns == docs.columns and not re.search(
        "Exchange|Python|Arrow", get_executed_plan(result)
    )
    assert result.filter("size(personal_data) > 0").first().key == "own key"
    assert find_personal_data(table(spark, [])).collect() == []
