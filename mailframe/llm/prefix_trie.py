"""A prefix trie over conversation turns, with the token savings from sharing prefixes.

Chat data often repeats prefixes: system prompts, regenerated answers, preference pairs. A trainer
that encodes a shared prefix once saves its tokens for every other conversation that starts with it.

A node is keyed by its depth and the XOR of the 128-bit hashes of its numbered turns. The XOR can be
accumulated block by block, so no conversation has to fit in memory, and only hashes are shuffled,
never texts. Subtree totals are computed by parallel tree contraction.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    bit_xor,
    char_length,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    expr,
    length,
    lit,
    row_number,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
)

from mailframe.algorithms.joins import join_lookup
from mailframe.llm.contraction import random_priority, compute_subtree_totals
from mailframe.sources.scratch import materialize

TURNS_PER_BLOCK = 4096

_BLOCK_KEY = ["conv_id", "block"]
_HASH_FIELDS = ("high", "low")
_ROOT = "named_struct('depth', 0L, 'high', 0L, 'low', 0L)"
_MIN_LONG = -(2**63)


@dataclass(frozen=True)
class PrefixTrie:
    """`ends` maps each `conv_id` to its terminal `node`. `nodes` has one row per `node` with:

    - its `parent` (null for the root), its `depth`, and the `digest` and `tokens` of its last turn;
    - `n_convs`, the number of conversations with this prefix, and `conv_id`, their smallest id;
    - `parent_conv_id`, the parent's `conv_id`, and `n_children`;
    - subtree totals: `n_nodes`, `n_leaves`, `stored_tokens` (counting each shared turn once), and
      `saved_tokens` (the tokens that the duplicate turns would have used).

    A prefix has the same `node` in every corpus, so it can be used as a join key between tries.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    block_turns: int = TURNS_PER_BLOCK,
) -> PrefixTrie:
    """Build a prefix trie from rows of `conv_id`, `turn`, `role` and `text`.

    Turns are ordered by `turn`, nulls first, with ties broken by digest. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and texts are never truncated. Rows
    with a null `conv_id` and all other columns are dropped. Empty input produces no nodes.

    `conversations` may list additional `conv_id` values; those without turns end at the root.
    `tokens` is each row's token count, which defaults to the number of code points in its text.
    """
    token_count = char_length("text") if tokens is None else tokens
    hashed_turns = turns.dropna(subset="conv_id").select(
        col("conv_id").cast("long"),
        "turn",
        _turn_digest().alias("digest"),
        coalesce(token_count, lit(0)).cast("long").alias("tokens"),
    )
    edges = materialize(_turn_edges(materialize(hashed_turns), block_turns))
    ends = materialize(
        _end_nodes(edges, turns.limit(0) if conversations is None else conversations)
    )
    nodes = materialize(
        _with_neighbor_info(materialize(_distinct_prefixes(edges, ends)))
    )

    weights = {
        "n_nodes": lit(1),
        "n_leaves": (col("n_children") == 0).cast("long"),
        "stored_tokens": col("tokens"),
        "saved_tokens": (col("n_convs") - 1) * col("tokens"),
    }
    totals = compute_subtree_totals(
        nodes.withColumns(weights), list(weights), _contraction_priority
    )
    return PrefixTrie(nodes.join(totals, "node"), ends)


def distinct_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Return `node`, `parent`, `role` and `text` for every non-root node.

    Together with `trie.ends`, this represents all conversations with shared turns deduplicated.
    """
    texts = turns.select("conv_id", _turn_digest().alias("digest"), *_role_and_text())
    deduplicated = texts.dropDuplicates(["conv_id", "digest"])
    with_texts = join_lookup(trie.nodes, deduplicated, ["conv_id", "digest"])
    return with_texts.select("node", "parent", "role", "text")


def end_digests(trie: PrefixTrie) -> DataFrame:
    """Hash each terminal `node`'s ascending, comma-joined conversation ids into `ends_sha256`.

    Ids are sorted and serialized in bounded ranges across all tasks. Only the hashing, which cannot
    be parallelized, processes a node's ranges sequentially, holding one at a time.
    """
    serialized_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    node_fields = ["depth", *_HASH_FIELDS]
    return (
        trie.ends.groupBy("node", shiftright("conv_id", 16).alias("range"))
        .agg(serialized_ids.cast("binary").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "range")
        .select("node.*", "ids")
        .mapInArrow(_hash_ranges, "depth long, high long, low long, ends_sha256 string")
        .select(struct(*node_fields).alias("node"), "ends_sha256")
    )


def number_turns(
    turns: DataFrame, tie_breakers: Sequence[str], block_turns: int = TURNS_PER_BLOCK
) -> DataFrame:
    """Add a 1-based `depth` per conversation, ordered by `turn` (nulls first), then `tie_breakers`.

    Rows are sorted within a `block` of consecutive turn numbers, which is also added as a column.
    Only a conversation's per-block row counts are gathered in a single task.
    """
    block = coalesce(expr(f"turn div {block_turns}"), lit(_MIN_LONG))
    with_block = turns.withColumn("block", block)
    rank_in_block = row_number().over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("turn", *tie_breakers)
    )
    block_sizes = with_block.groupBy(*_BLOCK_KEY).count()
    block_offsets = block_sizes.select(
        *_BLOCK_KEY, F.sum("count").over(_preceding_blocks_window()).alias("earlier")
    )
    return (
        with_block.withColumn("depth", rank_in_block)
        .join(block_offsets.dropna(), _BLOCK_KEY, "left")
        .withColumn("depth", expr("depth + coalesce(earlier, 0L)"))
        .drop("earlier")
    )


def _turn_edges(turns: DataFrame, block_turns: int) -> DataFrame:
    """Return one trie edge per turn, from `parent` to `node`."""
    turn_hash = sha2(concat_ws(":", "depth", F.hex("digest")), 256)
    numbered = number_turns(turns, ["digest"], block_turns).withColumns(
        {
            field: _hex_to_long(substring(turn_hash, 1 + 16 * i, 16))
            for i, field in enumerate(_HASH_FIELDS)
        }
    )
    block_hashes = numbered.groupBy(*_BLOCK_KEY).agg(
        *(bit_xor(field).alias(field) for field in _HASH_FIELDS)
    )
    preceding_xors = (
        bit_xor(field).over(_preceding_blocks_window()).alias(f"earlier_{field}")
        for field in _HASH_FIELDS
    )
    preceding_hashes = block_hashes.select(*_BLOCK_KEY, *preceding_xors).dropna()

    running_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_hash = {
        field: bit_xor(field)
        .over(running_window)
        .bitwiseXOR(coalesce(f"earlier_{field}", lit(0)))
        for field in _HASH_FIELDS
    }
    parent_hash = (
        col(f"node.{field}").bitwiseXOR(col(field)).alias(field)
        for field in _HASH_FIELDS
    )
    return (
        numbered.join(preceding_hashes, _BLOCK_KEY, "left")
        .withColumn(
            "node",
            struct(
                "depth", *(prefix_hash[field].alias(field) for field in _HASH_FIELDS)
            ),
        )
        .withColumn("parent", struct((col("depth") - 1).alias("depth"), *parent_hash))
        .select("conv_id", "node", "parent", "digest", "tokens")
    )


def _end_nodes(edges: DataFrame, conversations: DataFrame) -> DataFrame:
    root_rows = conversations.select(col("conv_id").cast("long"), expr(_ROOT)).dropna()
    path_nodes = edges.select("conv_id", "node").union(root_rows)
    return path_nodes.groupBy("conv_id").agg(F.max("node").alias("node"))


def _distinct_prefixes(edges: DataFrame, ends: DataFrame) -> DataFrame:
    root_rows = ends.select(
        "conv_id", expr(_ROOT).alias("node"), lit(0).alias("tokens")
    )
    return (
        edges.unionByName(root_rows, allowMissingColumns=True)
        .groupBy("node", "parent", "digest")
        .agg(
            F.max("tokens").alias("tokens"),
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
        )
    )


def _with_neighbor_info(prefixes: DataFrame) -> DataFrame:
    """Add `parent_conv_id`, `n_children` and `depth`. Spark handles join skew on `parent`."""
    parents = prefixes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    child_counts = prefixes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    return (
        prefixes.join(parents, "parent", "left")
        .join(child_counts, "node", "left")
        .fillna({"n_children": 0})
        .withColumn("depth", col("node.depth"))
    )


def _hash_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(ranges: Iterator[tuple]) -> str:
        hasher = sha256(next(ranges)[-1])
        for *_, ids in ranges:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        (*node, compute_digest(ranges))
        for node, ranges in groupby(rows, lambda row: row[:-1])
    )
    for chunk in batched(digests, 10_000):
        yield pa.record_batch(
            list(map(list, zip(*chunk))), ["depth", *_HASH_FIELDS, "ends_sha256"]
        )


def _contraction_priority(node: Column, round_number: int) -> Column:
    """Prioritize odd depths, then odd multiples of 2, and so on, halving a chain each round."""
    depth = node["depth"]
    trailing_zeros = bit_count(depth.bitwiseXOR(depth - 1))
    return array(trailing_zeros.cast("long"), random_priority(node, round_number))


def _preceding_blocks_window() -> Window:
    return (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _role_and_text() -> list[Column]:
    return [coalesce(name, lit("")).alias(name) for name in ("role", "text")]


def _turn_digest() -> Column:
    """Return a 128-bit hash of a turn. A length prefix disambiguates the role from the text."""
    role, text = _role_and_text()
    return unhex(substring(sha2(concat_ws(":", length(role), role, text), 256), 1, 32))


def _hex_to_long(hex_string: Column) -> Column:
    return conv(hex_string, 16, -10).cast("long")
