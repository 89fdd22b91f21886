"""Detect personal data (PII) in text using only built-in Spark functions.

A regular expression finds candidate spans, a validator such as the Luhn or mod-97 checksum confirms them, and context
words raise or lower their scores. The operator is a single projection with no shuffle or Python UDFs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
)

SPANS_TYPE = (
    "array<struct<kind:string,start:bigint,end:bigint,value:string,score:double>>"
)

CONTEXT_CHARACTERS = 40
POSITIVE_CONTEXT_BOOST = 35
NEGATIVE_CONTEXT_PENALTY = 25
# Context words that suggest a number is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "dummy",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

# Lookup table: the digit sum of 2 * d for each digit d from 0 to 9.
_LUHN_DOUBLED = "0246813579"
_IPV4_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of personal data. A validated match has a base score of ``points`` out of 100.

    ``cue`` is a cheap prefilter pattern that must occur in every match and lets most texts skip the full search.
    If ``certain`` is set, matches are reported regardless of score.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    points: int
    supporting_words: tuple[str, ...]
    certain: bool = False
    cue: str = "[0-9]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        digit = substring(digits, -position, 1)
        doubled = translate(digit, "0123456789", _LUHN_DOUBLED)
        return acc + when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    return aggregate(sequence(lit(1), length(digits)), lit(0), add_digit) % 10 == 0


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def is_valid_card(digits: Column) -> Column:
        return when(
            length(digits).between(min_digits, max_digits), _passes_luhn(digits)
        ).otherwise(False)

    return lambda value: _let(_extract_digits(value), is_valid_card)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    account = replace(value, lit(" "))
    rotated = concat(substr(account, lit(5)), substring(account, 1, 4))
    return length(account).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "credit",
    "debit",
    "mastercard",
    "payment",
    "visa",
)
_PHONE_CONTEXT_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")

# Possessive quantifiers stop Java's regex engine from recursing on long runs, and lookbehinds stop it from retrying at
# every position within a run. Neither changes what the four ``certain`` recognisers match.
RECOGNISERS = (
    Recogniser(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirms=lambda value: lit(True),
        points=80,
        supporting_words=("contact", "email", "mail", "mailto", "write"),
        certain=True,
        cue="@",
    ),
    Recogniser(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirms=lambda value: forall(
            split(value, r"\."), lambda octet: octet.rlike(f"^{_IPV4_OCTET_PATTERN}$")
        ),
        points=60,
        supporting_words=("address", "client", "host", "ip", "login", "server"),
        certain=True,
    ),
    Recogniser(
        kind="card",
        pattern="[0-9](?:[ -]?[0-9])++",
        confirms=_make_card_validator(16, 19),
        points=65,
        supporting_words=_CARD_CONTEXT_WORDS,
        certain=True,
    ),
    Recogniser(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirms=lambda value: length(_extract_digits(value)).between(8, 15),
        points=60,
        supporting_words=_PHONE_CONTEXT_WORDS,
        certain=True,
    ),
    Recogniser(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        confirms=_passes_mod_97,
        points=80,
        supporting_words=("account", "bank", "iban", "transfer"),
    ),
    Recogniser(
        kind="short_card",
        pattern=r"\+?[0-9](?:[ -]?[0-9])++",
        confirms=lambda value: value.rlike("^[3-6]")
        & _make_card_validator(13, 15)(value),
        points=35,
        supporting_words=_CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        kind="ssn",
        pattern="(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        confirms=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
        points=40,
        supporting_words=("social security", "ssn", "taxpayer"),
    ),
    Recogniser(
        kind="local_phone",
        pattern=r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        confirms=lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
        points=30,
        supporting_words=_PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Add a ``personal_data`` column with the spans detected in ``text``, ordered by recogniser and start offset.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a ``value`` and a ``score`` from
    0 to 1. Matches are leftmost and do not overlap within a kind. A match that fails validation is not retried as a
    shorter match. Kinds not marked ``certain`` are reported only if they score at least ``min_score``.

    Rows are processed independently and without truncation, so duplicate rows get identical spans and empty input
    produces empty output. Null or empty text has no spans. An existing ``personal_data`` column is overwritten; all
    other columns are preserved, including nulls.
    """
    text = coalesce(col("text"), lit(""))
    prefilters = sorted({recogniser.cue for recogniser in recognisers})

    def find_all_spans(prefilter_hits: Column) -> Column:
        span_arrays = (
            _spans_or_empty(
                prefilter_hits[prefilters.index(recogniser.cue)],
                _find_spans(text, recogniser, min_score),
            )
            for recogniser in recognisers
        )
        return concat(*span_arrays)

    return docs.withColumn(
        "personal_data",
        _let(array(*(text.rlike(pattern) for pattern in prefilters)), find_all_spans),
    )


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return when(condition, spans).otherwise(array().cast(SPANS_TYPE))


def _find_spans(text: Column, recogniser: Recogniser, min_score: float) -> Column:
    """Find one recogniser's spans. Spark does not return match offsets, so derive them from match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(value: Column, i: Column, end: Column) -> Column:
            context_length = lit(CONTEXT_CHARACTERS)
            context = concat_ws(
                " ", right(gaps[i], context_length), left(gaps[i + 1], context_length)
            )
            fields = struct(
                lit(recogniser.kind).alias("kind"),
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                _score_match(recogniser, context).alias("score"),
            )
            return when(recogniser.confirms(value), fields)

        steps = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        spans = _let(
            _let(steps, _prefix_sums),
            lambda ends: transform(matches, lambda v, i: build_span(v, i, ends[i])),
        )
        return F.filter(
            spans,
            lambda span: span["score"] >= (0.0 if recogniser.certain else min_score),
        )

    def matches_to_spans(matches: Column) -> Column:
        return _spans_or_empty(
            size(matches) > 0,
            _let(
                split(text, recogniser.pattern), lambda gaps: build_spans(matches, gaps)
            ),
        )

    return _let(regexp_extract_all(text, lit(recogniser.pattern), 0), matches_to_spans)


def _score_match(recogniser: Recogniser, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else lit(0)
        )

    adjustment = POSITIVE_CONTEXT_BOOST * contains_any(
        recogniser.supporting_words
    ) - NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    return greatest(lit(0), least(lit(100), recogniser.points + adjustment)) / 100


def _prefix_sums(steps: Column) -> Column:
    """Compute prefix sums in blocks of size sqrt(n), since appending to a single array would take quadratic time."""

    def sum_slice(numbers: Column, start: Column, count: Column) -> Column:
        return aggregate(
            F.slice(numbers, start + 1, count),
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        )

    block_size = ceil(sqrt(size(steps))).cast("int")
    block_sums = transform(
        sequence(lit(0), size(steps) - 1, block_size),
        lambda start: sum_slice(steps, start, block_size),
    )

    def prefix_sum_at(sums: Column, i: Column) -> Column:
        return sum_slice(sums, lit(0), (i / block_size).cast("int")) + sum_slice(
            steps, i - i % block_size, i % block_size + 1
        )

    return _let(
        block_sums, lambda sums: transform(steps, lambda _, i: prefix_sum_at(sums, i))
    )
