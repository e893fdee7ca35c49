"""Strict RFC 4180 field splitting and value parsing, using native Spark expressions.

Spark's CSV reader silently repairs malformed quoting, so it cannot identify records to quarantine.
All unbounded quantifiers below are possessive, so the regex engine iterates instead of recursing
and long fields cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlane.functions.money import MONEY

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_MONEY = r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"
_COUNT = r"[0-9]{1,9}"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this allows no extra trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_whole_record(line: Column) -> Column:
    """Check whether a record's first line is definitely a complete record, with no open quote."""
    return ~line.contains('"') | matches_fully(line, _RECORD)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    return F.when(is_plain, F.split(record, ",")).when(
        matches_fully(record, _RECORD), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def unquote_field(field: Column) -> Column:
    """Return the unquoted field value, or null if it is empty."""
    return F.when(~field.isin("", '""'), unquote(field))


def parse_header(record: Column) -> Column:
    """Parse a header record into column names. Return null if the quoting is malformed."""
    without_bom = F.regexp_replace(record, rf"\A{BYTE_ORDER_MARK}", "")
    return F.transform(split_fields(without_bom), unquote)


def parse_timestamp(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD HH:MM:SS string as `timestamp_ntz`. Return null if invalid."""
    return F.when(matches_fully(text, _TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_money(text: Column) -> Column:
    """Parse a plain amount with at most two digits after the point. Return null if invalid."""
    return F.when(matches_fully(text, _MONEY), text.try_cast(MONEY))


def parse_count(text: Column) -> Column:
    """Parse one to nine ASCII digits as an int. Return null if invalid."""
    return F.when(matches_fully(text, _COUNT), text.try_cast("int"))
