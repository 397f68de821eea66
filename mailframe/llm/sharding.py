"""Document sharding with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table, and the shards
take turns claiming their most preferred free slot. As a result, slots are spread almost evenly,
assigning a document takes one hash and one lookup, and adding or removing a shard moves few other
documents.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from heapq import heapreplace
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

# Caps the size of the broadcast lookup table, regardless of corpus size.
MAX_SLOTS = 2**21


@dataclass(frozen=True)
class ShardTable:
    """Lookup table from slot to shard name."""

    owners: tuple[str, ...]

    @classmethod
    def numbered(cls, n_shards: int, n_slots: int = 65_537) -> "ShardTable":
        return cls.fill({f"shard-{index:05}": 1 for index in range(n_shards)}, n_slots)

    @classmethod
    def fill(cls, weights: Mapping[str, float], n_slots: int = 65_537) -> "ShardTable":
        """Allocate slots to shards in proportion to their weights, regardless of input order.

        Use at least 100 slots per shard, and keep `n_slots` fixed when adding or removing shards.
        """
        if not 1 < n_slots <= MAX_SLOTS or any(
            n_slots % n == 0 for n in range(2, isqrt(n_slots) + 1)
        ):
            raise ValueError(
                f"The number of slots must be a prime of at most {MAX_SLOTS}."
            )
        if not 0 < len(weights) <= n_slots or min(weights.values()) <= 0:
            raise ValueError(
                f"There must be 1 to {n_slots} shards, each of positive weight."
            )

        preferences = {name: _preferred_slots(name, n_slots) for name in weights}
        heap = sorted((1 / weight, name, 1) for name, weight in weights.items())
        owners = [None] * n_slots
        for _ in range(n_slots):
            _, name, n_assigned = heap[0]
            owners[next(slot for slot in preferences[name] if owners[slot] is None)] = (
                name
            )
            heapreplace(heap, ((n_assigned + 1) / weights[name], name, n_assigned + 1))
        return cls(tuple(owners))


def assign_shards(docs: DataFrame, table: ShardTable, key: str = "doc_id") -> DataFrame:
    """Add `slot` and `shard` columns, determined only by each row's key. Does not shuffle.

    Keys are cast to string before hashing, so their type does not matter. Rows with equal keys go
    to the same shard, as do all rows with a null key.
    """
    lookup = pa.table({"slot": range(len(table.owners)), "shard": table.owners})
    slot = pmod(xxhash64(col(key).cast("string")), len(table.owners))
    slotted_df = docs.withColumn("slot", slot).drop("shard")
    return slotted_df.join(broadcast(docs.sparkSession.createDataFrame(lookup)), "slot")


def write_shards(
    docs: DataFrame, table: ShardTable, path: str, key: str = "doc_id"
) -> DataFrame:
    """Write Parquet partitioned by `shard` to a new path and return the written data.

    A shard that is too large for one task, e.g. due to a hot key, is split across several tasks.
    """
    sharded_df = assign_shards(docs, table, key)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _preferred_slots(shard_name: str, n_slots: int) -> Iterator[int]:
    """Return a shard's slot order. A fixed stride visits each slot once as `n_slots` is prime."""
    offset, stride = (xxhash.xxh64_intdigest(shard_name, seed) for seed in (0, 1))
    stride = stride % (n_slots - 1) + 1
    return ((offset + i * stride) % n_slots for i in range(n_slots))
