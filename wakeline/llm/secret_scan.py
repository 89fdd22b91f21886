"""Detect secrets in text using three fixed rules and a token-efficiency heuristic for unknown key formats.

A vocabulary trained on natural language encodes words and identifiers as long tokens, but random strings as tokens of
one or two characters. Long strings that are not known digests or identifiers are therefore tokenised, and those with
few characters per token are reported. The scan is a single pass with no shuffle.
"""

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from wakeline.llm.corpus import sanitise_text
from wakeline.llm.workers import prepare_workers

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")

# Pre-tokenisation pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes superlinear time, so longer strings are tokenised in slices of this length.
SLICE_CHARACTERS = 512
MIN_ASSIGNED_VALUE_LENGTH = 8

_ASSIGNMENT_RE = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY_RE = re.compile("AKIA[A-Z0-9]{12,}")
_HEX_RE = re.compile("[0-9a-f]{32,}")
_CANDIDATE_RE = re.compile("[A-Za-z0-9+/_-]{20,}={0,2}")

# High-entropy but public values: hex digests, UUIDs, subresource-integrity hashes, content ids, ULIDs and IBANs.
_KNOWN_DIGEST_RE = re.compile(
    r"""(?<![A-Za-z0-9])(?:
        (?:0x)?(?i:[0-9a-f]{128}|[0-9a-f]{96}|[0-9a-f]{64}|[0-9a-f]{56}|[0-9a-f]{40}|[0-9a-f]{32}|[0-9a-f]{24})
        | (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})
        | sha(?:1|256|384|512)-[A-Za-z0-9+/]+
        | Qm[1-9A-HJ-NP-Za-km-z]{44}
        | [0-7][0-9A-HJKMNP-TV-Z]{25}
        | [A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,}
    )(?![A-Za-z0-9])""",
    re.VERBOSE,
)
_DIGEST_LABEL_RE = re.compile(
    r"(?:md5|sha-?[0-9]+|checksum|digest|etag|commit|;base64)\W{1,4}$", re.IGNORECASE
)
_LABEL_LOOKBACK_CHARACTERS = 16
# One segment of an identifier or path: a number, a word with a numeric suffix, or camelCase words.
_IDENTIFIER_PART_RE = re.compile(
    "(?:[a-z]*+|[A-Z]++|[a-z]*+(?:[A-Z]{1,5}+[a-z]{2,}+[0-9]{0,3}+)++[A-Z]{0,5}+)[0-9]*+"
)
_IDENTIFIER_SEPARATOR_RE = re.compile("[+/_=-]")
_MAX_ABBREVIATION_LENGTH = 4
# Few words are this long, so these single-case letter runs must be tokenised to tell language from random strings.
_LONG_LETTER_RUN_RE = re.compile("[a-z]{13,}|[A-Z]{13,}")

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("chars_per_token", pa.float64()),
        ]
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    chars_per_token: float | None = None


def find_secrets(
    docs: DataFrame, vocabulary_path: Path | str, max_chars_per_token: float = 2.0
) -> DataFrame:
    """Add a ``secrets`` column with the spans detected in ``text``, sorted by start offset and then ``KINDS`` order.

    Each span has a ``kind`` and ``start`` and exclusive ``end`` offsets in code points. ``assign`` is a keyword such
    as "password" with an assigned value of 8 or more characters, ``access`` is a cloud access key id, and ``hex`` is
    32 or more lowercase hex digits. ``random`` is any other key-like string of 20 or more characters whose
    characters-per-token ratio is below ``max_chars_per_token``; its span also includes that ratio.
    ``vocabulary_path`` is the tiktoken rank file used for tokenisation.

    Rows are processed independently and without truncation, so duplicate rows get identical spans and empty input
    produces empty output. Null or empty text has no spans. An existing ``secrets`` column is overwritten; all other
    columns are preserved, including nulls.
    """
    prepare_workers(docs.sparkSession)
    rank_file = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary_path).read_bytes()
    )

    @arrow_udf(from_arrow_type(_SPANS_ARROW_TYPE))
    def scan_udf(texts: pa.Array) -> pa.Array:
        encoding = _load_encoding(rank_file.value)
        return pa.array(
            [
                _find_spans(text.as_py(), encoding, max_chars_per_token)
                for text in texts
            ],
            _SPANS_ARROW_TYPE,
        )

    return docs.withColumn("secrets", scan_udf(sanitise_text()))


@lru_cache(maxsize=1)
def _load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "secret-scan", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _find_spans(
    text: str, encoding: tiktoken.Encoding, max_chars_per_token: float
) -> list[Span]:
    candidates = list(_CANDIDATE_RE.finditer(text))
    spans = list(_find_rule_spans(text, candidates))
    matched_mask = bytearray(len(text))
    for span in spans:
        matched_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    for candidate in candidates:
        if 0 not in matched_mask[
            candidate.start() : candidate.end()
        ] or _is_labelled_digest(candidate):
            continue
        if not _is_identifier(
            _KNOWN_DIGEST_RE.sub("", candidate[0]), encoding, max_chars_per_token
        ):
            ratio = _chars_per_token(candidate[0], encoding)
            if ratio < max_chars_per_token:
                spans.append(Span("random", *candidate.span(), ratio))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_rule_spans(text: str, candidates: list[re.Match]) -> Iterator[Span]:
    for match in _ASSIGNMENT_RE.finditer(text):
        if len(match[1]) >= MIN_ASSIGNED_VALUE_LENGTH:
            yield Span("assign", *match.span())
    for match in _ACCESS_KEY_RE.finditer(text):
        yield Span("access", *match.span())
    # A long run of hex digits always lies inside a candidate, so there is no need to rescan the rest of the text.
    for candidate in candidates:
        for match in _HEX_RE.finditer(text, *candidate.span()):
            yield Span("hex", *match.span())


def _is_labelled_digest(candidate: re.Match) -> bool:
    start = candidate.start()
    return bool(
        _DIGEST_LABEL_RE.search(
            candidate.string, max(0, start - _LABEL_LOOKBACK_CHARACTERS), start
        )
    )


def _is_identifier(
    value: str, encoding: tiktoken.Encoding, max_chars_per_token: float
) -> bool:
    parts = _IDENTIFIER_SEPARATOR_RE.split(value)
    if (
        sum(len(part) for part in parts if not _IDENTIFIER_PART_RE.fullmatch(part))
        > _MAX_ABBREVIATION_LENGTH
    ):
        return False
    return all(
        _chars_per_token(run, encoding) >= max_chars_per_token
        for run in _LONG_LETTER_RUN_RE.findall(value)
    )


def _chars_per_token(value: str, encoding: tiktoken.Encoding) -> float:
    chunks = (
        value[start : start + SLICE_CHARACTERS]
        for start in range(0, len(value), SLICE_CHARACTERS)
    )
    return len(value) / sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)
