"""Merkle tree fingerprints of documents: equal roots imply equal texts, and diffs locate edits.

A paragraph is a line plus its trailing blank lines. A section starts at a Markdown heading and
ends after a paragraph selected by its hash, about one in eight. Boundaries are content-defined, so
inserting a paragraph changes its own section without shifting other boundaries. Paragraph hashes
are built from sentence hashes, so edits can also be located within one long line. Long sentences
are chunked further using a rolling hash. Every level covers the whole text without gaps.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_type

from mailframe.llm.batches import (
    map_texts,
    struct_array,
    text_ranges,
    sanitize_text,
    with_struct_fields,
)

PARAGRAPHS_PER_SECTION = 8
MAX_LEAF_LENGTH = 128

# Average distance between chunk boundaries and rolling hash window size, both in characters.
_CUT_SPACING, _HASHED_CHARACTERS = 32, 16
_HASH_BASE = 0x9E3779B1

_PARAGRAPH = re.compile(r"[^\n]*+\n(?:[ \t\r]*+\n)*+|[^\n]++")
_SENTENCE = re.compile(r"[^.!?。]*+[.!?。]++\s*+|[^.!?。]++")
_HEADING = re.compile(r"#{1,6} ")

# Each level stores its nodes in order: hashes truncated to 64 bits and end offsets in code points.
_LEVELS = ("sections", "paragraphs", "sentences")
_LEVEL = pa.struct({"hashes": pa.list_(pa.int64()), "ends": pa.list_(pa.int32())})
_TREE = pa.struct({"root": pa.string(), **dict.fromkeys(_LEVELS, _LEVEL)})
_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_COMPARISON = pa.struct({"likeness": pa.float64(), "removed": _SPANS, "added": _SPANS})

Span = tuple[int, int]
Level = tuple[list[int], list[int]]


def merkle_tree(text: Column | str = "text") -> Column:
    """Return a struct of the hex SHA-256 `root` and tree levels. Null is hashed as empty text."""
    return map_texts(_build_trees, _TREE, text)


def merkle_trees(**texts: Column | str) -> Column:
    """Return a struct with one tree per named text. Duplicate texts in a batch are hashed once."""
    result_type = pa.struct(dict.fromkeys(texts, _TREE))

    def build_batch(rows: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(rows.flatten()).dictionary_encode()
        distinct_trees = [
            _build_trees(encoded.dictionary[part])
            for part in text_ranges(encoded.dictionary)
        ]
        trees = pa.concat_arrays(distinct_trees).take(encoded.indices)
        columns = [
            trees.slice(i * len(rows), len(rows)) for i in range(len(result_type))
        ]
        return pa.StructArray.from_arrays(columns, fields=list(result_type))

    text_columns = (sanitize_text(text).alias(name) for name, text in texts.items())
    return arrow_udf(build_batch, from_arrow_type(result_type))(struct(*text_columns))


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two trees into `likeness`, spans `removed` from the old text and `added` to the new.

    `likeness` is the fraction of both texts' code points outside those spans: 1 for equal texts,
    including empty ones, and 0 if they share no leaf. Moved text does not count as an edit. Spans
    are code point offsets with an exclusive end. A null tree is treated as empty text.
    """
    return arrow_udf(_compare_tree_batch, from_arrow_type(_COMPARISON))(old, new)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `tree`, the only state needed to detect later edits."""
    return docs.select("doc_id", merkle_tree().alias("tree"))


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two fingerprint tables and return a row for each `doc_id` whose root differs.

    A document present in only one table is reported as fully removed or added. Rows with a null
    id are dropped, and duplicate ids are resolved by keeping the smallest root.
    """
    old, new = (
        trees.dropna(subset="doc_id").groupBy("doc_id").agg(F.min("tree").alias(side))
        for trees, side in ((old, "old"), (new, "new"))
    )
    changed = old.join(new, "doc_id", "full").where(
        "old.root IS DISTINCT FROM new.root"
    )
    return with_struct_fields(changed, compare_trees("old", "new"), _COMPARISON).drop(
        "old", "new"
    )


def _build_trees(texts: pa.StringArray) -> pa.StructArray:
    return pa.array(
        [_build_tree(text) for text in texts.to_numpy(zero_copy_only=False)], _TREE
    )


def _build_tree(text: str) -> tuple:
    """Build a Merkle tree, using a prefix byte per level to domain-separate text from hashes."""
    sentence_hashes = []
    sentence_sizes = []
    paragraph_hashes = []
    paragraph_sizes = []
    boundaries = {0}
    leaf_ends, start = None, 0
    for paragraph in _PARAGRAPH.findall(text):
        chunks = _SENTENCE.findall(paragraph)
        if max(map(len, chunks)) > MAX_LEAF_LENGTH:
            chunks = _split_into_leaves(
                chunks, start, leaf_ends := leaf_ends or _find_chunk_boundaries(text)
            )
        start += len(paragraph)
        leaf_hashes = [sha256(b"\0" + chunk.encode()).digest() for chunk in chunks]
        sentence_hashes += leaf_hashes
        sentence_sizes += map(len, chunks)
        if _HEADING.match(paragraph):
            boundaries.add(len(paragraph_hashes))
        paragraph_hashes.append(sha256(b"\1" + b"".join(leaf_hashes)).digest())
        paragraph_sizes.append(len(paragraph))
        if paragraph_hashes[-1][-1] % PARAGRAPHS_PER_SECTION == 0:
            boundaries.add(len(paragraph_hashes))

    sections = [
        slice(*bounds)
        for bounds in pairwise(sorted({*boundaries, len(paragraph_hashes)}))
    ]
    section_hashes = [
        sha256(b"\2" + b"".join(paragraph_hashes[section])).digest()
        for section in sections
    ]
    return (
        sha256(b"\3" + b"".join(section_hashes)).hexdigest(),
        _build_level(
            section_hashes, [sum(paragraph_sizes[section]) for section in sections]
        ),
        _build_level(paragraph_hashes, paragraph_sizes),
        _build_level(sentence_hashes, sentence_sizes),
    )


def _find_chunk_boundaries(text: str) -> list[int]:
    """Find chunk boundaries with a rolling hash, so an edit only affects nearby boundaries."""
    hashes = np.frombuffer(text.encode("utf-32-le"), "<u4") * _HASH_BASE
    width = 1
    while width < _HASHED_CHARACTERS:
        hashes = hashes[:-width] * (_HASH_BASE**width % 2**32) + hashes[width:]
        width *= 2
    return [
        *(width + (hashes < 2**32 // _CUT_SPACING).nonzero()[0]).tolist(),
        len(text),
    ]


def _split_into_leaves(
    sentences: list[str], start: int, boundaries: list[int]
) -> list[str]:
    """Split long sentences into leaves. `sentences` are consecutive, from text offset `start`."""
    leaves = []
    for sentence in sentences:
        offset = 0
        while len(sentence) - offset > MAX_LEAF_LENGTH:
            end = boundaries[
                bisect_left(boundaries, start + offset + _HASHED_CHARACTERS)
            ]
            leaves.append(sentence[offset : min(end - start, offset + MAX_LEAF_LENGTH)])
            offset += len(leaves[-1])
        leaves.append(sentence[offset:])
        start += len(sentence)
    return leaves


def _build_level(digests: list[bytes], sizes: list[int]) -> Level:
    return memoryview(b"".join(digests)).cast("q")[::4].tolist(), list(
        accumulate(sizes)
    )


def _compare_tree_batch(old: pa.Array, new: pa.Array) -> pa.Array:
    results = [
        _compare_tree_pair(*trees)
        for trees in zip(_levels_by_row(old), _levels_by_row(new))
    ]
    return struct_array(_COMPARISON, *zip(*results))


def _levels_by_row(trees: pa.StructArray) -> Iterator[tuple[Level, ...]]:
    def iter_rows(lists: pa.ListArray) -> Iterator[list[int]]:
        values = lists.values.to_numpy()
        return (
            values[start:end].tolist()
            for start, end in pairwise(lists.offsets.to_numpy())
        )

    return zip(
        *(zip(*map(iter_rows, trees.field(level).flatten())) for level in _LEVELS)
    )


def _compare_tree_pair(old: tuple[Level, ...], new: tuple[Level, ...]) -> tuple:
    """Diff two trees top-down, descending only into nodes with no match in the other tree."""
    text_lengths = [
        max(section_ends, default=0) for _, section_ends in (old[0], new[0])
    ]
    removed, added = ([(0, length)] for length in text_lengths)
    for old_level, new_level in zip(old, new):
        old_nodes = _nodes_within(old_level, removed)
        new_nodes = _nodes_within(new_level, added)
        removed, added = _find_unmatched_spans(
            old_nodes, new_nodes
        ), _find_unmatched_spans(new_nodes, old_nodes)
    edited_length = sum(end - start for start, end in removed + added)
    return 1 - edited_length / max(sum(text_lengths), 1), removed, added


def _nodes_within(level: Level, spans: list[Span]) -> list[tuple[int, int, int]]:
    (hashes, ends), nodes = level, []
    for start, end in spans:
        node_slice = slice(bisect_right(ends, start), bisect_right(ends, end))
        nodes += zip(hashes[node_slice], [start, *ends[node_slice]], ends[node_slice])
    return nodes


def _find_unmatched_spans(nodes: list[tuple], other_nodes: list[tuple]) -> list[Span]:
    """Match nodes one-to-one by hash and return the unmatched spans, merging adjacent ones."""
    remaining_counts = Counter([digest for digest, _, _ in other_nodes])
    spans = []
    for digest, start, end in nodes:
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        elif spans and spans[-1][1] == start:
            spans[-1] = spans[-1][0], end
        else:
            spans.append((start, end))
    return spans
