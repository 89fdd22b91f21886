"""Column expressions for strict parsing and validation of CSV lines.

Spark's CSV reader accepts stray quotes, padding and literals such as ``1d`` or ``Infinity``, and does not report
why it rejected a line. Uploads need strict validation and rejection reasons, so they use these expressions instead.
All patterns use possessive quantifiers, so long malformed lines take linear time and cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    split,
    substr,
    trim,
    when,
)

DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

_DECIMAL_CHARS_PATTERN = "[0123456789.+eE-]*+"
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*+)'


def without_carriage_return(line: Column) -> Column:
    """Strip one trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def has_content(line: Column) -> Column:
    """Check whether the line contains anything other than spaces."""
    return trim(line) != ""


def has_valid_quoting(line: Column) -> Column:
    """Check that every double quote either encloses a whole field or is escaped by doubling inside a quoted field."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def split_fields(line: Column) -> Column:
    """Split the line into fields and unquote them. Commas inside a fully quoted field are not delimiters."""
    # A line never contains a line feed, so it is safe to use one as a temporary delimiter.
    delimited = regexp_replace(
        concat(lit(","), line),
        rf',(?:"({_QUOTED_TEXT_PATTERN})"(?=,|\z)|([^,]*+))',
        "\n$1$2",
    )
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unquoted, "\n")).otherwise(split(line, ","))


def has_numeric_char_prefix(line: Column, num_fields: int) -> Column:
    """Check that the first ``num_fields`` fields contain only characters used in decimal numbers.

    Such fields are valid decimals if and only if they can be cast, so this fast path lets most lines skip
    full validation.
    """
    return line.rlike(
        r"\A" + ",".join([_DECIMAL_CHARS_PATTERN] * num_fields) + r"(?:,|\z)"
    )


def count_leading_numeric_fields(fields: Column) -> Column:
    """Count the leading fields that are empty, ``NaN`` or a decimal literal."""
    return regexp_count(
        concat(array_join(fields, "\n"), lit("\n")),
        lit(rf"\G(?:{DECIMAL_PATTERN}|NaN)?+\n"),
    )


def parse_decimal(field: Column) -> Column:
    """Parse a decimal literal as a double, returning null for any other input. Overflow gives infinity."""
    return when(field.rlike(rf"\A{DECIMAL_PATTERN}\z"), field.try_cast("double"))
