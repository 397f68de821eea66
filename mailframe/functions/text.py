"""Column functions for text normalization, decoding and tokenization."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    decode,
    encode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

ASCII_SPACE = " \t\n\r\f\v"

# Matches well-formed multi-byte UTF-8 sequences (RFC 3629) in text decoded as Latin-1.
_UTF8_SEQUENCE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)

# Tags need a name and attributes need values, so prose between '<' and '>' is not matched as a tag.
_ATTRIBUTE = r"""\s++[\w:-]++\s*+=\s*+(?:"[^"<]*+"|'[^'<]*+'|[^\s"'<>]++)"""
_TAG = rf"</?[A-Za-z][\w:-]*+(?:{_ATTRIBUTE})*+[ \t]*+/?>"
_COMMENT = r"<!--(?:[^-]|-(?!-))*+-->|<!(?i:doctype) [^<>\n]*+>"
# Matches tags, comments, entities and encoded words. The lookahead skips plain text quickly.
_MARKUP = rf"(?=[<&=])(?:{_TAG}|{_COMMENT}|&#?\w++;|=\?[^?\s]++\?[BbQq]\?[^?\s]*+\?=)"


def lowercase_column(name: str) -> Column:
    """Lowercase a column, preserving its name."""
    return lower(name).alias(name)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    slow_path = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(slow_path)


def bytes_as_text(data: Column) -> Column:
    """Decode as Latin-1 (one character per byte) so string functions handle any bytes losslessly."""
    return decode(data, "ISO-8859-1")


def read_as_utf8(latin1_text: Column) -> Column:
    """Reinterpret text from `bytes_as_text` as UTF-8, dropping invalid bytes."""
    valid_text = regexp_replace(
        latin1_text, rf"(?=[\x80-\xFF])(?:({_UTF8_SEQUENCE})|(?s:.))", "$1"
    )
    return encode(valid_text, "ISO-8859-1").cast("string")


def subject_and_body() -> Column:
    return concat_ws(" ", "subject", "body")


def strip_markup(text: Column) -> Column:
    return regexp_replace(text, _MARKUP, " ")


def extract_letter_tokens(text: Column) -> Column:
    """Extract lowercased tokens of two or more consecutive Unicode letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}\p{L}+"), 0)


def tokenize_words(text: Column) -> Column:
    """Strip HTML markup and encoded words, then tokenize with `extract_letter_tokens`."""
    return extract_letter_tokens(strip_markup(text))
