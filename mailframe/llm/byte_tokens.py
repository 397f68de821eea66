"""Fast and exact encoding with a byte-level tokenizer from the `tokenizers` library.

These tokenizers pre-tokenize text with a fixed pattern and never merge across the resulting
boundaries. Most boundaries can be detected from two adjacent bytes. Texts are split there, and each
distinct segment is passed to the library only once per worker.
"""

import json
import re
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from mailframe.llm.batches import SLICE_BYTES
from mailframe.llm.segments import SegmentCache, as_binary, as_ragged
from mailframe.llm.words import Ragged, lengths_to_offsets

_BYTES = np.arange(256)
_LETTER = np.isin(_BYTES | 32, np.arange(ord("a"), ord("z") + 1))
_ASCII_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
# Control characters, and the leading bytes of all non-ASCII whitespace.
_MAY_START_SPACE = (_BYTES <= 32) | np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])

# Per-byte flags. The second of each pair is twice the first, so one shift tests adjacent bytes.
_IS_LETTER = 1
_ENDS_LETTERS = 2
_IS_SPACE = 4
_STARTS_VISIBLE = 8
_KINDS = (
    _IS_LETTER * _LETTER
    + _ENDS_LETTERS * (~_LETTER & (_BYTES < 128))
    + _IS_SPACE * _ASCII_SPACE
    + _STARTS_VISIBLE * ~_MAY_START_SPACE
).astype(np.uint8)


class ByteEncoder:
    """Encodes texts as token ids followed by `end_id`, as uint16 if all ids fit, else uint32.

    Other tokenizer types also produce correct ids, but encode each text whole, without caching.
    """

    def __init__(self, end_id: int, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        config = json.loads(tokenizer_json)
        self._end_id = end_id
        max_id = max(vocabulary.values())
        self._dtype = "<u2" if max(end_id, max_id) < 2**16 else "<u4"
        self._cache = (
            SegmentCache(self._encode_stretches)
            if _uses_standard_pretokenizer(config)
            else None
        )

        # A byte-level token's string has one character per byte.
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._added = (
            re.compile("|".join(map(re.escape, added_tokens)).encode())
            if added_tokens
            else None
        )
        self._token_bytes = np.zeros(max_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.StringArray) -> Ragged:
        if self._cache:
            ids = self._encode_by_stretch(as_ragged(texts))
        else:
            encoded_texts = [self._ids_of(text).tobytes() for text in texts.to_pylist()]
            ids = as_ragged(pa.array(encoded_texts, pa.binary()), self._dtype)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self._end_id)
        return Ragged(terminated_ids, lengths_to_offsets(ids.lengths + 1))

    def _encode_by_stretch(self, texts: Ragged) -> Ragged:
        """Encode segments one byte window at a time to limit memory overhead on long texts."""
        is_boundary, start = self._cuts(texts), 0
        chunks = [np.zeros(0, self._dtype)]
        lengths = np.zeros(len(texts), np.int64)
        while start < len(texts.values):
            min_stop = min(start + SLICE_BYTES, len(texts.values))
            stop = min_stop + is_boundary[min_stop:].argmax()
            boundaries = start + np.flatnonzero(is_boundary[start : stop + 1])
            segments = (
                as_binary(Ragged(texts.values, boundaries))
                .view(pa.string())
                .dictionary_encode()
            )
            segment_offsets = np.searchsorted(
                boundaries, texts.offsets.clip(start, stop)
            )
            text_segments = Ragged(segments.indices.to_numpy(), segment_offsets)
            ids = as_ragged(
                self._cache.encode(segments.dictionary, text_segments), self._dtype
            )
            chunks.append(ids.values)
            lengths, start = lengths + ids.lengths, stop
        return Ragged(np.concatenate(chunks), lengths_to_offsets(lengths))

    def _cuts(self, texts: Ragged) -> np.ndarray:
        """Return a mask of the byte offsets where a text can be split without changing its ids.

        Splits are safe after a run of letters and before the last character of a whitespace run.
        They are also safe after that character, unless it is a space, which joins the next word.
        """
        flags = _KINDS[texts.values]
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        pairs = flags[:-1] & (flags[1:] >> 1)
        ends_space = (pairs & _IS_SPACE).astype(bool)
        # Ignore byte pairs that span two texts.
        ends_space[
            texts.offsets[(texts.offsets > 0) & (texts.offsets < len(flags))] - 1
        ] = False
        is_boundary[:-2] = ends_space
        is_boundary[1:-1] |= (pairs & _IS_LETTER).view(bool) | (
            ends_space & (texts.values[:-1] != 32)
        )
        for token in self._added.finditer(texts.values) if self._added else ():
            is_boundary[max(token.start() - 1, 0) : token.end()] = False
        is_boundary[texts.offsets] = True
        return is_boundary

    def _encode_stretches(self, segments: Iterable[str]) -> Iterator[bytes]:
        """Encode segments in batches to amortize call overhead, then split ids by byte length."""
        for batch in batched(segments, 256):
            ids = self._ids_of(batch, is_pretokenized=True)
            byte_ends = np.cumsum([len(segment.encode()) for segment in batch])
            ends = np.searchsorted(
                np.cumsum(self._token_bytes[ids]), byte_ends, "right"
            )
            id_bytes = ids.tobytes()
            yield from [
                id_bytes[a:b] for a, b in pairwise([0, *(ends * ids.itemsize).tolist()])
            ]

    def _ids_of(self, text: str | tuple[str, ...], **options: bool) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False, **options
        )
        return np.array(encoding.ids, self._dtype)


def _uses_standard_pretokenizer(config: dict) -> bool:
    """Check for a byte-level BPE tokenizer with no normalization and the default split pattern."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    context_flags = ("lstrip", "rstrip", "single_word")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(
            token["content"].isascii() and not any(map(token.get, context_flags))
            for token in config["added_tokens"]
        )
    )
