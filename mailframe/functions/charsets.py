"""Charset decoding. Spark's `decode` supports few charsets and cannot skip invalid bytes."""

import binascii
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, when

from mailframe.functions.columns import map_non_null

_ENCODED_WORD_PATTERN = re.compile(r"=\?([^?\s]++)\?([BbQq])\?([^?\s]*+)\?=", re.ASCII)
_Q_TEXT_PATTERN = re.compile(r"(?:[!-<>-~]|=[0-9A-Fa-f]{2})*+")


def decode_header(header: Column) -> Column:
    """Unfold a header and decode its RFC 2047 encoded words."""
    unfolded = regexp_replace(header, r"[\r\n]+", "")
    # Most headers have no encoded words, so avoid serializing them to the Python worker.
    encoded = when(unfolded.contains("=?"), unfolded)
    return coalesce(map_non_null(_decode_words, pa.string(), encoded), unfolded)


def decode_bytes(data: bytes, charset: str | None, errors: str = "ignore") -> str:
    """Decode bytes, dropping invalid ones by default. A missing or unknown charset uses UTF-8."""
    try:
        text = data.decode(charset or "utf-8", errors)
    except (LookupError, ValueError):
        return data.decode("utf-8", errors)
    # A few codecs, such as UTF-7, can produce lone surrogates, which cannot be stored as UTF-8.
    return text if text.isascii() else text.encode("utf-8", errors).decode()


def is_lossy(data: bytes, charset: str | None) -> bool:
    return decode_bytes(data, charset) != decode_bytes(data, charset, errors="replace")


def _decode_words(header: str) -> str:
    parts, offset = [], 0
    for match in _ENCODED_WORD_PATTERN.finditer(header):
        charset, encoding, data = match.groups()
        if (decoded := _decode_word_payload(encoding, data)) is None:
            continue
        preceding_text = header[offset : match.start()]
        if not parts or preceding_text.strip(" \t"):
            parts.append(preceding_text)
        parts.append(decode_bytes(decoded, charset.partition("*")[0]))
        offset = match.end()
    return "".join(parts) + header[offset:]


def _decode_word_payload(encoding: str, data: str) -> bytes | None:
    if encoding in "Qq":
        return (
            binascii.a2b_qp(data, header=True)
            if _Q_TEXT_PATTERN.fullmatch(data)
            else None
        )
    try:
        return binascii.a2b_base64(data, strict_mode=True)
    except ValueError:
        return None
