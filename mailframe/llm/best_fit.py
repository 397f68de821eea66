"""Bin-pack documents into as few sequences as possible, without splitting any that fit in one.

A document longer than a sequence is split into a leading remainder followed by full-length pieces.
Short pieces are hash-partitioned into groups of bounded size, so each group reflects the corpus's
length distribution, and each group is packed by one task using bin completion. The least-filled
sequences are then pooled into fewer groups and repacked, with their current packing as the incumbent.

Packing uses only lengths. Token ids are materialized once and joined to their placements at the end.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from mailframe.llm.batches import text_ranges, sanitize_text
from mailframe.llm.bin_completion import complete_bins
from mailframe.llm.byte_tokens import ByteEncoder
from mailframe.llm.packing import SEQUENCE_LENGTH, TokenizerConfig
from mailframe.llm.segments import as_binary, as_ragged, broadcast_with_worker_cache
from mailframe.llm.words import Ragged, index_ranges, lengths_to_offsets
from mailframe.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = (
    "key long, length long, sequence_id long, offset long, is_loose boolean"
)
# Maximum fraction of a group's pieces to repack, which makes each round smaller than the last.
_POOLED_SHARE = 1 / 3


@dataclass(frozen=True)
class SearchLimits:
    """Limits on the group size and the number of search steps for each packing task.

    Every piece is packed regardless of these limits. Raising them can only slightly reduce padding.
    """

    group_pieces: int = 30_000
    steps_per_piece: int = 20
    extra_steps: int = 200_000


def pack_whole_documents(
    docs: DataFrame,
    tokenizer_config: TokenizerConfig,
    sequence_length: int = SEQUENCE_LENGTH,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output columns are `doc_id`, `piece`, `start`, `length`, `sequence_id`, `offset` and `ids`.

    Every row is packed, even with a null or duplicate id. Null or empty text encodes to just the end
    token, and long text is split into as many pieces as needed. Equal-length pieces may swap places.
    Sequence ids are unique but not consecutive, and other input columns are dropped. Pass the result
    to `packing.assemble_sequences` to build the padded sequences.
    """
    tokenizer_definition = Path(tokenizer_config.path).read_text(encoding="utf-8")
    build_encoder = partial(ByteEncoder, tokenizer_config.end_id)
    encode_and_split = partial(
        _encode_and_split,
        broadcast_with_worker_cache(
            docs.sparkSession, tokenizer_definition, build_encoder
        ),
        sequence_length,
    )
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    # Materialize so that the generated keys stay stable if a downstream task is retried.
    key = monotonically_increasing_id()
    pieces = materialize(
        texts.mapInArrow(encode_and_split, _PIECE_SCHEMA).withColumn("key", key)
    )

    is_short = col("length") < sequence_length
    placements = place_pieces(pieces.filter(is_short), sequence_length, limits).drop(
        "length"
    )
    placed = (
        pieces.filter(is_short)
        .join(placements, "key")
        .unionByName(_place_in_own_sequences(pieces.filter(~is_short)))
    )
    ids = arrow_udf(_widen_to_uint32, "binary")("ids", "length").alias("ids")
    return placed.select(
        "doc_id", "piece", "start", "length", "sequence_id", "offset", ids
    )


def place_pieces(
    pieces: DataFrame, capacity: int, limits: SearchLimits = SearchLimits()
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece, given its unique `key` and its `length`.

    `pieces` is read twice, so it should be materialized. Repacking repeats until one group remains.
    """
    pending = _place_in_own_sequences(pieces.select("key", "length"))
    finalized = pending.limit(0)
    num_groups = ceil(pending.count() / limits.group_pieces)

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity, limits)

    while num_groups:
        group_id = pmod(xxhash64("sequence_id", lit(num_groups)), lit(num_groups))
        packed = materialize(
            pending.groupBy(group_id).applyInArrow(pack_group, _PLACEMENT_SCHEMA)
        )
        finalized = finalized.union(packed.filter("NOT is_loose").drop("is_loose"))
        pending = packed.filter("is_loose").drop("is_loose")
        num_groups = (
            ceil(pending.count() / limits.group_pieces) if num_groups > 1 else 0
        )
    return finalized.union(pending)


def _place_in_own_sequences(pieces: DataFrame) -> DataFrame:
    """Assign each piece its own sequence. A sequence's id is the key of its first piece."""
    return pieces.withColumns(
        {"sequence_id": col("key"), "offset": lit(0).cast("long")}
    )


def _encode_and_split(
    encoder: Callable[[], ByteEncoder], limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_ranges(batch["text"])
    ):
        ids = encoder().encode(docs["text"].cast(pa.string()))
        piece_counts = -(-ids.lengths // limit)
        piece_ranges = index_ranges(np.zeros_like(piece_counts), piece_counts)
        doc_index = piece_ranges.owners
        piece_index = piece_ranges.values
        end = (
            ids.lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * limit
        )
        length = np.minimum(end, limit)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": as_binary(Ragged(ids.values, lengths_to_offsets(length))),
            }
        )


def _pack_group(group: pa.Table, capacity: int, limits: SearchLimits) -> pa.Table:
    """Pack one group using bin completion. The result is independent of input row order."""
    group = group.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    keys_by_length = defaultdict(list)
    current_bins = defaultdict(tuple)
    columns = group.to_pydict()
    for key, length, sequence_id in zip(
        columns["key"], columns["length"], columns["sequence_id"]
    ):
        keys_by_length[length].append(key)
        current_bins[sequence_id] += (length,)

    max_steps = limits.steps_per_piece * len(group) + limits.extra_steps
    bins = complete_bins(
        columns["length"], capacity, max_steps, list(current_bins.values())
    ).bins
    bins.sort(key=sum)
    lengths = Ragged(np.concatenate(bins), lengths_to_offsets(list(map(len, bins))))
    keys = np.array(
        [keys_by_length[length].pop() for packed_bin in bins for length in packed_bin]
    )
    bin_starts = lengths.offsets[lengths.owners]
    token_offsets = lengths_to_offsets(lengths.values)
    is_underfilled = lengths.totals(lengths.values) < capacity
    should_repack = is_underfilled & (lengths.offsets[1:] <= _POOLED_SHARE * len(keys))
    return pa.table(
        {
            "key": keys,
            "length": lengths.values,
            "sequence_id": keys[bin_starts],
            "offset": token_offsets[:-1] - token_offsets[bin_starts],
            "is_loose": should_repack[lengths.owners],
        }
    )


def _widen_to_uint32(ids: pa.Array, lengths: pa.Array) -> pa.Array:
    """Convert stored token ids to little-endian unsigned 32-bit integers."""
    raw_bytes = as_ragged(ids.cast(pa.binary())).values
    offsets = lengths_to_offsets(lengths.to_numpy())
    return as_binary(
        Ragged(
            raw_bytes.view(f"<u{len(raw_bytes) // offsets[-1]}").astype("<u4"), offsets
        )
    )
