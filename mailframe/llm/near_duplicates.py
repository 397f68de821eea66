"""Near-duplicate detection using b-bit MinHash, verified against the full shingle sets.

1. Documents with identical shingle sets are linked to the smallest id among them, and only that
   representative goes through the remaining steps.
2. Representatives that share an LSH band bucket become *candidates*.
3. Texts are compared in *cells* of bounded size. A cell matches the pairs that pass both the
   signature estimate and the exact check, and emits at most one edge per document, not per pair.
4. Members of hot buckets are first assigned to two random cells each, along with the bucket's most
   typical member (its hub). This connects a very large cluster of near duplicates in linear time.
5. Unmatched members are marked *dissimilar* if they have too many unique shingles to be near
   duplicates of each other. This resolves a bucket of texts that only share a long footer, also in
   linear time.
6. Every bucket is then searched exhaustively, block by block, using signatures only. Pairs resolved
   in steps 4 and 5 are skipped, and the remaining plausible pairs are verified in a cell.

Bucket size is never capped. If a bucket is still full of texts that are not near duplicates, all of
its pairs are compared, but only by bit counts and with the work distributed across all tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from mailframe.algorithms.components import connected_components
from mailframe.algorithms.joins import (
    join_lookup,
    bloom_prefilter,
    split_by_bloom_filter,
)
from mailframe.llm.batches import (
    bounded_ranges,
    map_texts,
    unused_column_name,
    sanitize_text,
)
from mailframe.llm.minhash import SKETCH, MinHash
from mailframe.llm.words import Ragged, index_ranges, splitmix64, lengths_to_offsets
from mailframe.sources.scratch import materialize

_PAIRS_PER_BATCH = 2**17


@dataclass(frozen=True)
class TaskLimits:
    """Block and cell size limits. They bound per-task memory and do not affect the result."""

    block_members: int = 256
    cell_members: int = 128
    cell_shingles: int = 400_000


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), sizes: TaskLimits = TaskLimits()
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in a connected component of near duplicates, and that document
    is marked `kept`. Null and empty texts never match. Rows with the same id count as one document,
    which can match on any of its texts and reports the largest shingle count. Rows with a null id
    and all other columns are dropped.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    sketch = inline(array(map_texts(minhash.sketch, SKETCH, "text")))
    sketches = materialize(texts.select("doc_id", sketch))

    representatives = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles", "buckets", "signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    duplicate_sets = representatives.filter("copies > 1").select(
        "set_digest", col("doc_id").alias("dst")
    )
    edges = sketches.join(duplicate_sets, "set_digest").select(
        col("doc_id").alias("src"), "dst"
    )

    candidates = materialize(_find_candidates(representatives, sizes))
    confirm = partial(
        _confirmed_links, candidates=candidates, texts=texts, minhash=minhash
    )
    assignments = materialize(_assign_initial_cells(candidates, sizes))
    hot_assignments = assignments.filter(col("size") > sizes.block_members)
    clusters = _cluster_within_cells(hot_assignments, confirm)
    resolved = clusters.union(
        _group_dissimilar_documents(
            hot_assignments.filter("choice = 0"), clusters, texts, minhash, sizes
        )
    )
    remaining = materialize(
        _assign_remaining_pairs(
            assignments.filter("choice = 0"), resolved, minhash, sizes
        )
    )
    edges = edges.union(clusters).union(confirm(remaining))

    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return (
        sketches.groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"))
        .join(components, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), sizes: TaskLimits = TaskLimits()
) -> DataFrame:
    """Keep the first row of each near-duplicate group, by id and then text, with all its columns.

    Rows with a null id cannot be matched and are always kept. Most rows without a duplicate are
    identified by a Bloom filter during the scan and skip the shuffle.
    """
    duplicates = (
        near_duplicate_groups(docs, minhash, sizes)
        .filter("NOT kept")
        .select("doc_id", "kept")
    )
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    temp_col = unused_column_name(docs, "place")
    repeated_ids = (
        docs_with_id.groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id", lit(True))
    )
    cast_doc_id = col("doc_id").cast(docs.schema["doc_id"].dataType)
    flagged_ids = materialize(
        duplicates.union(repeated_ids).withColumn("doc_id", cast_doc_id)
    )
    possible_duplicates, passthrough = split_by_bloom_filter(
        docs_with_id, flagged_ids, ["doc_id"]
    )
    ids_to_drop = flagged_ids.filter("NOT kept").select(col("doc_id").alias(temp_col))
    return (
        possible_duplicates.join(
            ids_to_drop, col("doc_id") == col(temp_col), "left_anti"
        )
        .withColumn(
            temp_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        )
        .filter(col(temp_col) == 1)
        .drop(temp_col)
        .union(passthrough)
        .union(docs.filter("doc_id IS NULL"))
    )


def _find_candidates(representatives: DataFrame, sizes: TaskLimits) -> DataFrame:
    """Return the documents that share buckets, listing those buckets in `shared`, largest first."""
    members = representatives.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    buckets_by_size = sort_array(collect_set(struct("size", "bucket")), asc=False)
    shingle_share = col("n_shingles") / sizes.cell_shingles
    cell_share = greatest(shingle_share, lit(1 / sizes.cell_members))
    return (
        join_lookup(members, shared_buckets, ["bucket"])
        .groupBy("doc_id")
        .agg(buckets_by_size.alias("shared"))
        .join(
            representatives.select(
                "doc_id", "signature", cell_share.alias("cell_share")
            ),
            "doc_id",
        )
    )


def _assign_initial_cells(candidates: DataFrame, sizes: TaskLimits) -> DataFrame:
    """Assign each document a `cell` in its largest bucket, and in its second largest if hot.

    The documents assigned to a bucket are hash-partitioned into as many cells as they need. Copies
    may be similar to their original but not to each other, so the member with the most bucket
    collisions overall (the hub) is replicated to every cell of a hot bucket. Each `home` partition
    is filled from first-choice assignments only, since fewer homes mean less replication later.
    """
    is_hot_bucket = col("size") > sizes.block_members
    is_top_two = col("choice") < 2
    members = (
        candidates.withColumn(
            "mates", expr("aggregate(shared.size, 0L, (a, b) -> a + b)")
        )
        .select("*", posexplode("shared").alias("choice", "chosen"))
        .select("*", "chosen.*")
        .filter((col("choice") == 0) | is_hot_bucket)
    )
    layouts = members.groupBy("bucket").agg(
        ceil(F.sum(when(is_top_two, col("cell_share")))).alias("cells"),
        ceil(F.sum(when(col("choice") == 0, col("cell_share")))).alias("homes"),
        F.max(when(is_hot_bucket, struct("mates", "doc_id", "size"))).alias("hub"),
    )
    salt = xxhash64("doc_id", "bucket")
    selected = join_lookup(members.filter(is_top_two), layouts, ["bucket"]).withColumns(
        {"place": pmod(salt, "cells"), "home": xxhash64("bucket", pmod(salt, "homes"))}
    )
    hubs = layouts.dropna(subset="hub").selectExpr(
        "bucket", "hub.*", "explode(sequence(0L, cells - 1)) AS place"
    )
    cell = xxhash64("bucket", "place").alias("cell")
    assignments = selected.unionByName(hubs, allowMissingColumns=True)
    return assignments.select(
        "doc_id", "signature", "shared", "choice", "size", "home", cell
    )


def _cluster_within_cells(
    seats: DataFrame, confirm: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the cluster id (`crowd`) of each document with a near duplicate in any of its cells."""
    if seats.isEmpty():
        return seats.select("doc_id", col("doc_id").alias("crowd")).limit(0)
    components = connected_components(confirm(seats))
    return components.select("node", "component").toDF("doc_id", "crowd")


def _group_dissimilar_documents(
    hot_assignments: DataFrame,
    joined: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    sizes: TaskLimits,
) -> DataFrame:
    """Documents of crowded buckets of which no two can be near duplicates, as one more `crowd`.

    Near duplicates have in common at least 2t / (1 + t) of the smaller set, for the threshold t.
    A stranger holds so many shingles alone that less than this share of its own set is left.
    """
    if (
        hot_assignments.join(joined, "doc_id", "left_anti").count()
        <= sizes.block_members
    ):
        return joined.limit(0)

    def compute_shingles(batch: pa.StringArray) -> pa.ListArray:
        shingle_sets = minhash.shingles(batch)
        return pa.ListArray.from_arrays(
            shingle_sets.offsets, shingle_sets.values.view(np.int64)
        )

    shingles = map_texts(compute_shingles, pa.list_(pa.int64()), "text").alias(
        "shingles"
    )
    shingle_sets = materialize(
        bloom_prefilter(texts, hot_assignments, ["doc_id"]).select("doc_id", shingles)
    )
    unique_shingle_counts = (
        shingle_sets.select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .count()
    )
    single_text_size = when(count("*") == 1, F.max(size("shingles"))).alias("size")
    max_unique_ratio = (1 - minhash.threshold) / (1 + minhash.threshold)
    dissimilar_docs = materialize(
        unique_shingle_counts.join(
            shingle_sets.groupBy("doc_id").agg(single_text_size), "doc_id"
        )
        .filter(col("count") > max_unique_ratio * col("size") + 0.5)
        .join(joined, "doc_id", "left_anti")
    )
    group_id = dissimilar_docs.agg(F.min("doc_id")).first()[0]
    return dissimilar_docs.select("doc_id", lit(group_id).cast("long").alias("crowd"))


def _assign_remaining_pairs(
    home_assignments: DataFrame, joined: DataFrame, minhash: MinHash, sizes: TaskLimits
) -> DataFrame:
    """Assign a common cell to every plausible pair that shares a bucket and is still unresolved.

    Each document has a home partition of similar documents, and a pair's cell is keyed by its two
    homes. A text is therefore shuffled once per neighbouring home, not once per pair or per band.
    """
    labeled = home_assignments.join(joined, "doc_id", "left")
    row = struct(
        "doc_id", "home", coalesce("crowd", "doc_id").alias("label"), "signature"
    )
    members = labeled.select(
        explode("shared.bucket").alias("bucket"), "crowd", row.alias("row")
    )
    tiles = _tiles(members, sizes.block_members)
    matches = tiles.mapInArrow(
        partial(_find_plausible_matches, minhash), "cell long, guests array<long>"
    )
    distinct_doc_ids = array_distinct(flatten(collect_set("guests")))
    return matches.groupBy("cell").agg(explode(distinct_doc_ids).alias("doc_id"))


def _tiles(members: DataFrame, block_members: int) -> DataFrame:
    """Split each bucket into blocks and return the block pairs (`left`, `right`) to compare.

    The largest resolved group (`crowd`) fills the bucket's first blocks, which are never compared
    with each other. `right` is null when a block is compared with itself.
    """
    group_size = when(col("crowd").isNotNull(), col("count")).otherwise(0).alias("size")
    layouts = (
        members.groupBy("bucket", "crowd")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct(group_size, "crowd")).alias("largest"),
        )
        .filter("size > largest.size")
        .select(
            "bucket",
            col("largest.crowd").alias("largest"),
            ceil(col("largest.size") / block_members).alias("settled"),
            ceil((col("size") - col("largest.size")) / block_members).alias("loose"),
        )
    )
    salt = xxhash64("row.doc_id")
    block = when(col("crowd") == col("largest"), pmod(salt, "settled")).otherwise(
        col("settled") + pmod(salt, "loose")
    )
    blocks = materialize(
        join_lookup(members, layouts, ["bucket"])
        .withColumn("block", block)
        .repartition("bucket", "block")
        .groupBy("bucket", "block", "settled")
        .agg(collect_list("row").alias("left"))
    )
    unresolved_blocks = blocks.filter("block >= settled")
    preceding_block = explode(sequence(lit(0), col("block") - 1)).alias("block")
    block_pairs = unresolved_blocks.filter("block > 0").select(
        "bucket", preceding_block, "left"
    )
    right_blocks = blocks.select("bucket", "block", col("left").alias("right"))
    block_pairs = block_pairs.join(right_blocks, ["bucket", "block"]).select(
        "left", "right"
    )
    return block_pairs.unionByName(
        unresolved_blocks.select("left"), allowMissingColumns=True
    )


def _find_plausible_matches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_estimate = minhash.min_estimate
    for batch in batches:
        left = batch["left"]
        right = batch["right"].fill_null(batch["left"])
        pair_counts = left.value_lengths().to_numpy() * right.value_lengths().to_numpy()
        for rows in bounded_ranges(pair_counts, _PAIRS_PER_BATCH):
            yield _match_tiles(left[rows], batch["right"][rows], minhash, min_estimate)


def _match_tiles(
    left: pa.ListArray, right: pa.ListArray, minhash: MinHash, min_estimate: float
) -> pa.RecordBatch:
    is_self_join = right.is_null().to_numpy(zero_copy_only=False)
    right = right.fill_null(left)
    doc_id, home, label, signatures = pa.concat_arrays(
        [left.flatten(), right.flatten()]
    ).flatten()
    doc_id = doc_id.to_numpy()
    home = home.to_numpy().view(np.uint64)
    label = label.to_numpy()
    signatures = minhash.signature_matrix(signatures)

    left_sizes = left.value_lengths().to_numpy()
    right_sizes = right.value_lengths().to_numpy()
    right_starts = left_sizes.sum() + lengths_to_offsets(right_sizes)[:-1]
    pairs = index_ranges(
        np.repeat(right_starts, left_sizes), np.repeat(right_sizes, left_sizes)
    )
    pairs = np.stack([pairs.owners, pairs.values])
    # A self-joined block produces each pair in both orders.
    is_mirrored = np.repeat(is_self_join, left_sizes * right_sizes) & np.greater(
        *doc_id[pairs]
    )
    pairs = pairs[:, np.not_equal(*label[pairs]) & ~is_mirrored]
    pairs = pairs[:, minhash.estimate(*signatures[pairs]) >= min_estimate]

    cell = np.tile(splitmix64(home[pairs]).sum(axis=0).view(np.int64), 2)
    cells, counts = np.unique(cell, return_counts=True)
    members = Ragged(
        doc_id[pairs].ravel()[np.argsort(cell)], lengths_to_offsets(counts)
    ).distinct()
    member_lists = pa.ListArray.from_arrays(members.offsets, members.values)
    return pa.record_batch({"cell": cells, "guests": member_lists})


def _confirmed_links(
    seats: DataFrame, candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the verified edges in each cell. Prefiltering avoids shuffling most of the corpus."""
    filtered_texts = bloom_prefilter(texts, seats, ["doc_id"]).withColumn(
        "text", sanitize_text("text")
    )
    with_signatures = filtered_texts.join(
        candidates.select("doc_id", "signature"), "doc_id"
    )
    min_estimate = minhash.min_estimate

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        signatures = minhash.signature_matrix(cell["signature"].combine_chunks())
        adjacency = minhash.estimate(signatures[:, None], signatures) >= min_estimate
        adjacency &= minhash.confirm(cell["text"].cast(pa.string()).combine_chunks())
        doc_id = cell["doc_id"].to_numpy()
        root_id = doc_id[_label_components(adjacency)]
        return pa.table(
            {"src": doc_id[root_id != doc_id], "dst": root_id[root_id != doc_id]}
        )

    cells = (
        seats.select("doc_id", "cell").join(with_signatures, "doc_id").groupBy("cell")
    )
    return cells.applyInArrow(find_cell_edges, "src long, dst long")


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ):
        labels = np.minimum(labels, min_labels[min_labels])
    return labels
