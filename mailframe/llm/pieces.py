"""Lossless SentencePiece encoding and decoding of text columns.

Token ids match the `sentencepiece` library, with one exception. The library treats U+2581 as a
space, so that character does not round-trip; here it is encoded using byte fallback.
"""

from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from mailframe.llm.batches import map_texts, struct_array, with_struct_fields
from mailframe.llm.segments import (
    SegmentCache,
    as_binary,
    as_ragged,
    concat_by_offsets,
    broadcast_with_worker_cache,
)
from mailframe.llm.viterbi import PieceSearch
from mailframe.llm.words import Ragged

_SPACE_MARK = "▁"
_UTF8_CONTINUATION = slice(0x80, 0xC0)
_IDS = pa.list_(pa.int32())
_ENCODING_RESULT_TYPE = pa.struct(
    {"ids": _IDS, "n_tokens": pa.int64(), "round_trip": pa.bool_()}
)


class PieceCodec:
    """Encodes and decodes batches of texts. Construct it from the output of `parse_model`."""

    def __init__(self, model: dict):
        self._ids = model["ids"]
        self._byte_ids = model["byte_ids"]
        self._unknown_id = model["unknown_id"]
        self._prefix = model["prefix"]
        self._spellings = pa.array(model["spellings"], pa.binary())
        self._search = PieceSearch(model["scores"], model["scores_are_ranks"])
        self._is_seam = _safe_split_table(self._ids)
        self._cache = SegmentCache(partial(map, self._encode_segment))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        prefixed = pc.binary_join_element_wise(self._prefix, texts, "")
        text_bytes = as_ragged(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        ids = as_ragged(self._cache.encode(*self._segments(text_bytes)), "i4")
        return pa.ListArray.from_arrays(ids.offsets, ids.values)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        ids = pc.fill_null(ids, pa.scalar([], ids.type))
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)),
            flat_ids,
            self._unknown_id,
        )
        offsets = ids.offsets.to_numpy()
        text_bytes = concat_by_offsets(
            self._spellings.take(valid_ids), offsets - offsets[0]
        )
        texts = (
            raw.decode(errors="replace")
            for raw in text_bytes.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [text.removeprefix(self._prefix) for text in texts], pa.string()
        )

    def encode_and_check(self, texts: pa.StringArray) -> pa.StructArray:
        ids = self.encode(texts)
        token_counts = ids.value_lengths().to_numpy()
        return struct_array(
            _ENCODING_RESULT_TYPE, ids, token_counts, pc.equal(self.decode(ids), texts)
        )

    def _segments(self, texts: Ragged) -> tuple[pa.StringArray, Ragged]:
        """Split texts at safe boundaries into cacheable segments, mostly single words."""
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[1:-1] = self._is_seam.take(
            texts.values[:-1] * np.uint16(256) + texts.values[1:]
        )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = (
            as_binary(Ragged(texts.values, boundaries))
            .view(pa.string())
            .dictionary_encode()
        )
        offsets = np.searchsorted(boundaries, texts.offsets)
        return segments.dictionary, Ragged(segments.indices.to_numpy(), offsets)

    def _encode_segment(self, segment: str) -> bytes:
        ids = array("i")
        for piece in self._search.pieces(segment):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()


@dataclass(frozen=True)
class PieceModel:
    """A broadcast SentencePiece model with column functions for encoding and decoding."""

    codec: Callable[[], PieceCodec]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PieceModel":
        return cls(
            broadcast_with_worker_cache(
                spark, parse_model(Path(path).read_bytes()), PieceCodec
            )
        )

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the full text as token ids. A null or empty text yields an empty array."""
        codec = self.codec
        return map_texts(lambda texts: codec().encode(texts), _IDS, text)

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode an array of token ids to text. A null array yields an empty string.

        Control ids produce no text, null and unknown ids produce the model's unknown-token string,
        and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        codec = self.codec

        def decode_ids(values: pa.Array) -> pa.Array:
            return codec().decode(values)

        return arrow_udf(decode_ids, "string")(ids)


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add `ids`, `n_tokens` and `round_trip` (whether the ids decode back to the original text).

    Null and empty texts both encode to an empty array. No shuffle is required.
    """
    codec = model.codec
    encoded = map_texts(
        lambda texts: codec().encode_and_check(texts), _ENCODING_RESULT_TYPE, "text"
    )
    return with_struct_fields(docs, encoded, _ENCODING_RESULT_TYPE)


def parse_model(serialized: bytes) -> dict:
    """Parse a unigram or BPE model into a plain dict. The model must encode any text losslessly."""
    model = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    normalizer = model.normalizer_spec
    trainer = model.trainer_spec
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        )
    ):
        raise ValueError(
            "Only plain unigram and byte-pair models that keep text intact are read."
        )

    ids = {}
    scores = {}
    byte_ids = {}
    piece_bytes = []
    for piece_id, piece in enumerate(model.pieces):
        if piece.type == piece_types.NORMAL:
            text = piece.piece.replace(_SPACE_MARK, " ")
            ids[text], scores[text] = piece_id, piece.score
            piece_bytes.append(text.encode())
        elif piece.type == piece_types.BYTE:
            byte = int(piece.piece.strip("<>"), 16)
            byte_ids[byte] = piece_id
            piece_bytes.append(bytes([byte]))
        else:
            piece_bytes.append(
                trainer.unk_surface.encode()
                if piece.type == piece_types.UNKNOWN
                else b""
            )
    return {
        "ids": ids,
        "scores": scores,
        "scores_are_ranks": trainer.model_type == TrainerSpec.BPE,
        "byte_ids": byte_ids,
        "spellings": piece_bytes,
        "unknown_id": trainer.unk_id,
        "prefix": " " if normalizer.add_dummy_prefix else "",
    }


def _safe_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that are safe to split because no piece contains them."""
    is_safe_split = np.ones((256, 256), bool)
    is_safe_split[:, _UTF8_CONTINUATION] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_safe_split[pair] = False
    return is_safe_split
