"""Arrow-batched functions for extracting bodies and MIME parts from raw messages.

Parts are located by searching for their boundaries, so attachments that are not requested are
never split into lines or copied. Malformed messages are parsed best-effort and never raise.
"""

import binascii
import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column

from mailframe.functions.charsets import is_lossy, decode_bytes
from mailframe.functions.columns import map_non_null

_ENVELOPE = rb"(?:From [^\n]*+\n?)?+"
_HEADER_BLOCK = re.compile(
    _ENVELOPE + rb"((?:(?:[!-9;-~]*+:|[ \t])[^\n]*+\n?)*+)(?:\r?\n)?"
)
_CONTENT_HEADER = re.compile(
    rb"\ncontent-(type|disposition|transfer-encoding):([^\n]*+(?:\n[ \t][^\n]*+)*+)",
    re.I,
)
_PARAMETER = re.compile(
    r';\s*+([^\s;=]++)\s*+=\s*+(?:"((?:[^"\\]|\\.)*+)"|([^;]*+))', re.S
)

_TEXT = pa.string()
_PART = pa.struct(
    {
        "content_type": _TEXT,
        "disposition": _TEXT,
        "file_name": _TEXT,
        "num_bytes": pa.int64(),
    }
)
_ATTACHMENT = pa.struct(
    {
        "part_number": pa.int32(),
        "file_name": _TEXT,
        "content_type": _TEXT,
        "content": pa.binary(),
    }
)
_BODY_SOURCE = pa.struct(
    {
        "part_number": pa.int32(),
        "content_type": _TEXT,
        "charset": _TEXT,
        "transfer_encoding": _TEXT,
        "is_lossy": pa.bool_(),
    }
)


class _LeafPart(NamedTuple):
    content_type: str
    headers: dict[str, str]
    encoded: memoryview
    is_whole_message: bool


def message_body(raw: Column | str) -> Column:
    """Extract the first non-attachment text/plain part, or a single-part message's payload."""
    return map_non_null(_body, _TEXT, raw)


def body_source(raw: Column | str) -> Column:
    """Return the number, type and encoding of the part used by `message_body`, or null."""
    return map_non_null(_describe_body, _BODY_SOURCE, raw)


def mime_parts(raw: Column | str) -> Column:
    """List the type, disposition, file name and decoded size of each leaf part, depth-first."""
    return map_non_null(_describe_parts, pa.list_(_PART), raw)


def attachments(raw: Column | str) -> Column:
    """List the part number, file name, type and decoded bytes of each attachment or named part."""
    return map_non_null(_attachments, pa.list_(_ATTACHMENT), raw)


def _is_body(leaf: _LeafPart) -> bool:
    is_attachment = "attachment" in leaf.headers.get("disposition", "")
    return leaf.is_whole_message or (
        leaf.content_type == "text/plain" and not is_attachment
    )


def _body(raw: bytes) -> str:
    leaf = next(filter(_is_body, _iter_leaf_parts(raw)), None)
    return decode_bytes(_decode_payload(leaf), _charset(leaf)) if leaf else ""


def _describe_body(raw: bytes) -> tuple | None:
    for part_number, leaf in enumerate(_iter_leaf_parts(raw), start=1):
        if _is_body(leaf):
            charset = _charset(leaf)
            encoding = _transfer_encoding(leaf)
            return (
                part_number,
                leaf.content_type,
                charset,
                encoding,
                is_lossy(_decode_payload(leaf), charset),
            )
    return None


def _describe_parts(raw: bytes) -> list[tuple]:
    return [
        (leaf.content_type, *_parse_disposition(leaf), len(_decode_payload(leaf)))
        for leaf in _iter_leaf_parts(raw)
    ]


def _attachments(raw: bytes) -> list[tuple]:
    records = []
    for part_number, leaf in enumerate(_iter_leaf_parts(raw), start=1):
        disposition, file_name = _parse_disposition(leaf)
        if disposition == "attachment" or file_name is not None:
            records.append(
                (part_number, file_name, leaf.content_type, _decode_payload(leaf))
            )
    return records


def _parse_disposition(leaf: _LeafPart) -> tuple[str | None, str | None]:
    """Return the disposition type and file name from the Content-Disposition header."""
    header = leaf.headers.get("disposition")
    return (
        (None, None)
        if header is None
        else (_main_value(header), _get_header_parameter(header, "filename"))
    )


def _iter_leaf_parts(raw: bytes) -> Iterator[_LeafPart]:
    """Yield leaf parts in depth-first order, descending into attached messages."""
    stack = [(0, len(raw), "text/plain", False)]
    while stack:
        start, end, default_type, in_multipart = stack.pop()
        header_match = _HEADER_BLOCK.match(raw, start, end)
        headers = {
            name.decode().lower(): value.decode(errors="ignore").strip()
            for name, value in reversed(
                _CONTENT_HEADER.findall(b"\n" + header_match[1])
            )
        }
        content_type = _main_value(headers.get("type", default_type))
        if content_type.count("/") != 1:
            content_type = "text/plain"

        if content_type in ("message/rfc822", "message/global"):
            stack.append((header_match.end(), end, "text/plain", in_multipart))
        elif content_type.startswith("multipart/") and (
            spans := _find_part_spans(
                raw,
                header_match.end(),
                end,
                _get_header_parameter(headers["type"], "boundary"),
            )
        ):
            child_type = (
                "message/rfc822" if content_type == "multipart/digest" else "text/plain"
            )
            stack.extend((*span, child_type, True) for span in reversed(spans))
        else:
            # The line break before a boundary is part of the delimiter, not the payload.
            if in_multipart and raw.endswith(b"\n", header_match.end(), end):
                end -= 2 if raw.endswith(b"\r\n", header_match.end(), end) else 1
            yield _LeafPart(
                content_type,
                headers,
                memoryview(raw)[header_match.end() : end],
                start == 0,
            )


def _find_part_spans(
    raw: bytes, start: int, end: int, boundary: str | None
) -> list[tuple[int, int]]:
    """Return the (start, end) offsets of each part in a multipart body.

    If the closing boundary is missing, the last part extends to `end`.
    """
    if boundary is None:
        return []
    delimiter = b"\n--" + boundary.rstrip().encode()
    spans, part_start, position = [], None, start
    while (delimiter_start := raw.find(delimiter, position - 1, end)) >= 0:
        position = raw.find(b"\n", delimiter_start + len(delimiter), end) + 1 or end
        rest_of_line = raw[delimiter_start + len(delimiter) : position].rstrip(
            b" \t\r\n"
        )
        if rest_of_line not in (b"", b"--"):
            continue
        if part_start is not None and part_start <= delimiter_start:
            spans.append((part_start, delimiter_start + 1))
        if rest_of_line:
            return spans
        part_start = position
    return spans if part_start is None else [*spans, (part_start, end)]


def _main_value(header: str) -> str:
    return header.partition(";")[0].strip().lower()


def _get_header_parameter(header: str, param_name: str) -> str | None:
    for name, quoted, unquoted in _PARAMETER.findall(header):
        value = (
            re.sub(r'\\([\\"])', r"\1", quoted)
            if "\\" in quoted
            else quoted or unquoted.strip()
        )
        if name.lower() == param_name:
            return value
        if name.lower() == f"{param_name}*" and value.count("'") >= 2:
            charset, _language, percent_encoded = value.split("'", 2)
            return decode_bytes(unquote_to_bytes(percent_encoded), charset)
    return None


def _charset(leaf: _LeafPart) -> str | None:
    return (
        _get_header_parameter(leaf.headers.get("type", ""), "charset") or ""
    ).lower() or None


def _transfer_encoding(leaf: _LeafPart) -> str | None:
    return leaf.headers.get("transfer-encoding", "").lower() or None


def _decode_payload(leaf: _LeafPart) -> bytes:
    encoding = _transfer_encoding(leaf)
    payload = bytes(leaf.encoded)
    if encoding == "quoted-printable":
        return binascii.a2b_qp(payload)
    if encoding == "base64":
        try:
            return binascii.a2b_base64(payload + b"==")
        except binascii.Error:
            # The last base64 group was truncated to one character: pad it and drop the extra byte.
            return binascii.a2b_base64(payload + b"A==")[:-1]
    return payload
