"""Sequence packing: concatenate all token ids, then split them into fixed-length sequences.

The first pass tokenizes each document and materializes it with its token offset within its
partition. Prefix sums over the per-partition token counts then give every document its global
offset, and the second pass splits documents at sequence boundaries. No tokens are shuffled, and
only the final sequence can be short.

Token ids are serialized as little-endian unsigned 32-bit integers, the format that trainers read.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from tokenizers import Tokenizer

from mailframe.llm.batches import text_ranges, sanitize_text
from mailframe.llm.segments import (
    SegmentCache,
    as_binary,
    as_ragged,
    broadcast_with_worker_cache,
)
from mailframe.llm.words import Ragged, index_ranges, lengths_to_offsets, split_words
from mailframe.sources.scratch import materialize

SEQUENCE_LENGTH = 2048

_SEPARATOR = "\x01"
_TOKENISED_SCHEMA = "doc_id long, part int, place long, doc_tokens long, ids binary"
_PIECE_NUMERIC_COLUMNS = ["start", "length", "doc_tokens", "sequence_id", "offset"]


@dataclass(frozen=True)
class TokenizerConfig:
    """The path to a `tokenizers` file and the end-of-document token id.

    Set `by_word` for a tokenizer that drops whitespace and marks word endings. Each distinct word
    is then tokenized only once, which produces the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


def pack_documents(
    docs: DataFrame, config: TokenizerConfig, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per piece.

    Each piece has its `doc_id`, its `start` and `length` within the document's `doc_tokens`, its
    `sequence_id`, its `offset` in that sequence, and its `ids`. All rows are packed in partition
    order, including those with a null or duplicate id. A null or empty text yields only the end id,
    and a long text spans as many sequences as it needs. Other columns are dropped.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(config.path).read_text(encoding="utf-8")
    encoder = broadcast_with_worker_cache(
        spark, tokenizer_json, partial(_Encoder, config)
    )
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    # Materialize so offsets match the totals even if a recomputed task would read different rows.
    tokenized = materialize(
        texts.mapInArrow(partial(_tokenize_batches, encoder), _TOKENISED_SCHEMA)
    )

    # Only one value per partition is collected and broadcast, regardless of partition size.
    totals = dict(tokenized.groupBy("part").sum("doc_tokens").collect())
    part_starts = lengths_to_offsets(
        [
            totals.get(partition_id, 0)
            for partition_id in range(max(totals, default=0) + 1)
        ]
    )
    split_batches = partial(
        _split_into_pieces, spark.sparkContext.broadcast(part_starts), sequence_length
    )
    numeric_schema = ", ".join(f"{name} long" for name in _PIECE_NUMERIC_COLUMNS)
    return tokenized.mapInArrow(
        split_batches, f"doc_id long, {numeric_schema}, ids binary"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, unpadded `length` and `boundaries`.

    A short sequence is padded to the full length, unless its length is a power of two.
    """
    piece = struct("offset", "doc_id", "start", "length", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sort_array(collect_list(piece)).alias("pieces")
    )
    length = col("length").cast("int")
    pad_length = when(bit_count(length) == 1, 0).otherwise(sequence_length - length)
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    return sequences.select(
        "sequence_id",
        concat(
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)), padding
        ),
        "length",
        transform("pieces", lambda x: x.dropFields("ids")),
    ).toDF("sequence_id", "ids", "length", "boundaries")


class _Encoder:
    """Encodes texts as token ids followed by the end id, using the narrowest dtype that fits."""

    def __init__(self, config: TokenizerConfig, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._end_id = config.end_id
        self._dtype = (
            "<u2" if max(self._end_id, *vocabulary.values()) < 2**16 else "<u4"
        )
        self._divider_ids = self._ids_of(_SEPARATOR)
        self._cache = SegmentCache(self._encode_words) if config.by_word else None

    def encode(self, texts: pa.StringArray) -> Ragged:
        if self._cache:
            encoded = self._cache.encode(*split_words(texts))
        else:
            encoded = pa.array(
                [self._ids_of(text).tobytes() for text in texts.to_pylist()]
            )
        ids = as_ragged(encoded, self._dtype)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self._end_id)
        return Ragged(terminated_ids, lengths_to_offsets(ids.lengths + 1))

    def _encode_words(self, words: Iterable[str]) -> Iterator[bytes]:
        """Encode words in separator-delimited batches, as call overhead costs as much as a word."""
        for batch in batched(words, 128):
            ids = self._ids_of(f" {_SEPARATOR} ".join([*batch, ""]))
            ends = (
                np.flatnonzero(np.isin(ids, self._divider_ids)) * ids.itemsize
            ).tolist()
            if len(ends) == len(batch):
                id_bytes, starts = ids.tobytes(), [
                    0,
                    *(end + ids.itemsize for end in ends),
                ]
                yield from [id_bytes[start:end] for start, end in zip(starts, ends)]
            else:
                yield from [self._ids_of(word).tobytes() for word in batch]

    def _ids_of(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, self._dtype)


def _tokenize_batches(
    encoder: Callable[[], _Encoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batches:
        for rows in text_ranges(batch["text"]):
            ids = encoder().encode(batch["text"][rows].cast(pa.string()))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "part": np.full(len(ids), partition_id, np.int32),
                    "place": token_offset + ids.offsets[:-1],
                    "doc_tokens": ids.lengths,
                    "ids": as_binary(ids),
                }
            )
            token_offset += len(ids.values)


def _split_into_pieces(
    part_starts: Broadcast, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows] for batch in batches for rows in text_ranges(batch["ids"])
    ):
        doc_lengths = docs["doc_tokens"].to_numpy()
        id_bytes = as_ragged(docs["ids"].cast(pa.binary()))
        doc_starts = (
            part_starts.value[docs["part"].to_numpy()] + docs["place"].to_numpy()
        )
        doc_sequences = index_ranges(
            doc_starts // window,
            (doc_starts + doc_lengths - 1) // window - doc_starts // window + 1,
        )
        doc_idx = doc_sequences.owners
        sequence_ids = doc_sequences.values
        piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * window)
        piece_lengths = (
            np.minimum((doc_starts + doc_lengths)[doc_idx], (sequence_ids + 1) * window)
            - piece_starts
        )

        ids = id_bytes.values.view(
            f"<u{len(id_bytes.values) // doc_lengths.sum()}"
        ).astype("<u4")
        numeric_columns = (
            piece_starts - doc_starts[doc_idx],
            piece_lengths,
            doc_lengths[doc_idx],
            sequence_ids,
            piece_starts % window,
        )
        columns = (
            docs["doc_id"].take(doc_idx),
            *numeric_columns,
            as_binary(Ragged(ids, lengths_to_offsets(piece_lengths))),
        )
        yield pa.record_batch(
            list(columns), names=["doc_id", *_PIECE_NUMERIC_COLUMNS, "ids"]
        )
