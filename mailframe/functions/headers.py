"""Column functions for parsing the headers of raw email messages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    substr,
    substring_index,
)

from mailframe.functions.text import bytes_as_text, read_as_utf8

# Possessive quantifiers prevent a regex stack overflow on headers with many lines.
_HEADER_BLOCK = r"\A(?:\nFrom [^\n]*+)?+(\n(?:(?>[!-9;-~]*:|[ \t])[^\n]*\n?)*+)"
_INNER_BREAK = r"\r(?!\n)|\r?\n(?=[ \t])"
_VALUE = rf"(?:[ \t\f\x0B]|{_INNER_BREAK})*+((?:[^\r\n]+|{_INNER_BREAK})*+)"


def truncate_at_blank_line(raw: Column) -> Column:
    """Truncate a raw message at the blank line that ends its headers, without decoding it."""
    prefix = substring_index(
        substring_index(raw.cast("string"), "\n\r\n", 1), "\n\n", 1
    )
    return substr(raw, lit(1), octet_length(prefix) + 1)


def header_block(raw: Column) -> Column:
    """Extract the top-level header lines as Latin-1 text, each preceded by a newline.

    A leading mbox 'From ' line is skipped. The block ends at the first other line that is neither
    a header nor a continuation.
    """
    text = concat(lit("\n"), bytes_as_text(truncate_at_blank_line(raw)))
    return regexp_extract(text, _HEADER_BLOCK, 1)


def header_value(block: Column | str, name: str) -> Column:
    """Return the value of the first header matching `name` (case-insensitive), or null.

    Line folding and encoded words are preserved.
    """
    name_pattern = rf"\n(?i:\Q{name}\E):"
    skip_pattern = rf"\A(?:(?!{name_pattern})\n[^\n]*)*+"
    values = regexp_extract_all(block, lit(skip_pattern + name_pattern + _VALUE), 1)
    return read_as_utf8(get(values, 0))


def message_ids(header: Column) -> Column:
    """Extract the non-empty IDs in angle brackets. A null header returns an empty array."""
    return regexp_extract_all(coalesce(header, lit("")), lit("<([^<>]++)>"), 1)


def extract_relay(received: Column | str) -> Column:
    """Return the lowercased hostname after a Received header's leading 'from', or null."""
    relay = regexp_extract(received, r"(?i)\Afrom\s++(\S+)", 1)
    return nullif(lower(relay), lit(""))
