"""Per-worker caching to tokenise each distinct text segment once rather than per occurrence."""

from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from mailframe.llm.words import Ragged


class SegmentCache:
    """Cache the encodings of up to `capacity` segments of at most `max_length` characters."""

    def __init__(
        self,
        encode: Callable[[Iterable[str]], Iterable[bytes]],
        capacity: int = 800_000,
        max_length: int = 32,
    ):
        self._encode = encode
        self._capacity = capacity
        self._max_length = max_length
        self._known: dict[str, bytes] = {}

    def encode(self, vocabulary: pa.StringArray, texts: Ragged) -> pa.BinaryArray:
        """Return the concatenated segment encodings for each text.

        Each row of `texts` holds indices into `vocabulary`.
        """
        segments = vocabulary.to_numpy(zero_copy_only=False)
        encodings = np.fromiter(map(self._known.get, segments), object, len(segments))
        misses = np.flatnonzero(np.equal(encodings, None))
        encodings[misses] = np.fromiter(
            self._encode(segments[misses]), object, len(misses)
        )
        cacheable = misses[
            pc.utf8_length(vocabulary).to_numpy()[misses] <= self._max_length
        ]
        self._known.update(zip(segments[cacheable], encodings[cacheable]))
        if len(self._known) > self._capacity:
            # Frequent segments tend to be cached early, so evict the newer half of the entries.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        return concat_by_offsets(
            pa.array(encodings, pa.binary()).take(texts.values), texts.offsets
        )


def as_ragged(strings: pa.Array, dtype: str = "u1") -> Ragged:
    """Return a zero-copy view of a string or binary array as a ragged array of `dtype`."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def as_binary(rows: Ragged) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array (the inverse of `as_ragged`)."""
    offsets = pa.array(rows.offsets * np.int64(rows.values.itemsize), pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.binary(), len(rows), buffers)


def concat_by_offsets(parts: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the parts between each pair of consecutive offsets."""
    ragged = as_ragged(parts)
    return as_binary(Ragged(ragged.values, ragged.offsets[offsets]))


def broadcast_with_worker_cache[Data, Tool](
    spark: SparkSession, data: Data, factory: Callable[[Data], Tool]
) -> Callable[[], Tool]:
    """Broadcast `data` and return a getter for the cached result of `factory(data)`.

    Each Python worker lazily builds one instance and reuses it across tasks.
    """
    broadcast: Broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = factory(broadcast.value["data"])
        return broadcast.value["tool"]

    return get_or_create
