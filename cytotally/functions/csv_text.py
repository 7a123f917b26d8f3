"""SQL expressions that parse CSV text and cast its fields inside the JVM.

The patterns follow RFC 4180. All their quantifiers are possessive, so matching takes linear time and
constant stack space regardless of input length.
"""

from cytotally.functions.expressions import is_in

# Strings that labs use to mark a missing value.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null", "None")

_BYTE_ORDER_MARK = "﻿"
_QUOTED_FIELD = r'(?:"[^"]*+")++'
_FIELD = rf'(?>{_QUOTED_FIELD}|(?:[^",\r\n]++|\r(?!\n))*+)'
_WELL_QUOTED_TEXT = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_INTEGER_PATTERN = r"\A-?[0-9]++(?:\.0++)?\z"


def strip_byte_order_mark(text: str) -> str:
    """Remove a leading byte order mark, if present."""
    return f"if(startswith({text}, '{_BYTE_ORDER_MARK}'), substring({text}, 2), {text})"


def is_well_quoted(text: str) -> str:
    """True if every quote in the text opens a field, closes one, or is escaped by doubling within one."""
    return f"""(NOT contains({text}, '"') OR {text} RLIKE r'{_WELL_QUOTED_TEXT}')"""


def has_odd_quotes(line: str) -> str:
    """True if the line has an odd number of quotes, and so can't be a complete record."""
    return (
        f"""(octet_length({line}) - octet_length(replace({line}, '"', ''))) % 2 = 1"""
    )


def opens_quoted_field(line: str) -> str:
    """True if appending a closing quote would make the line a valid record."""
    return is_well_quoted(f"""concat({line}, '"')""")


def closes_quoted_field(line: str) -> str:
    """True if the line can complete a record that has an open quoted field."""
    return is_well_quoted(f"""concat('"', {strip_carriage_return(line)})""")


def strip_carriage_return(line: str) -> str:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def split_records(text: str) -> str:
    """Split text into records, skipping blank lines. Null if the text is null or its quoting is malformed."""
    return f"CASE WHEN {is_well_quoted(text)} THEN regexp_extract_all({text}, r'{_RECORD}', 0) END"


def split_fields(record: str) -> str:
    """Split a correctly quoted record into fields and unquote them."""
    raw_fields = (
        f"regexp_extract_all(concat(',', {record}), r',({_QUOTED_FIELD}|[^,]*+)', 1)"
    )
    unquoted = """if(startswith(raw, '"'), replace(substring(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return f"""if(contains({record}, '"'), transform({raw_fields}, raw -> {unquoted}), split({record}, ','))"""


def null_if_missing(field: str) -> str:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return f"CASE WHEN NOT {is_in(field, NULL_MARKERS)} THEN {field} END"


def parse_long(field: str) -> str:
    """Parse a plain integer, such as ``-7`` or ``41.0``, as a BIGINT. Anything else yields null."""
    return f"CASE WHEN {field} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast(substring_index({field}, '.', 1) AS BIGINT) END"


def is_invalid_long(field: str) -> str:
    """True if the field is non-null and can't be parsed as a 64-bit integer."""
    return f"({field} IS NOT NULL AND {parse_long(field)} IS NULL)"
