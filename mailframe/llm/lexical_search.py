"""Batch top-k document retrieval with integer BM25 scores.

Queries are processed in blocks of bounded size. For each block, a first pass over the corpus stores
each document's length and counts of the block's terms, from which Spark aggregates corpus
statistics. A second pass over those counts evaluates the block's `SharingGraph`: the partial score
of a term set shared by several queries is computed once per document, then added to the score of
each query that uses it.

Documents are never shuffled. Each task emits only its top k per query, so a term that occurs in
every document, or a large group of duplicates, does not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from mailframe.llm.batches import SLICE_BYTES, bounded_ranges, map_texts, struct_array
from mailframe.llm.segments import as_binary, as_ragged
from mailframe.llm.sharing import SharingGraph
from mailframe.llm.words import Ragged, lengths_to_offsets
from mailframe.sources.scratch import materialize, scratch_path, short_lived_scratch

# Terms are runs of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(
        byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
    ).lower(),
    "u1",
)
_TERM_LISTS = pa.list_(pa.string())
_TERM_COUNTS = pa.struct(
    {
        "length": pa.int64(),
        "terms": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
    }
)
_CANDIDATE_SCHEMA = "item_id long, doc_id long, score long"
_CELLS_PER_BATCH = 2**21
_MERGE_BUCKETS = 256


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring: `k1` is term frequency saturation in tenths, `b` length normalization in %."""

    k1: int = 20
    b: int = 50

    def weights(self, doc_frequencies: np.ndarray, n_documents: int) -> np.ndarray:
        """Return the inverse document frequency, scaled by 1000 and rounded down."""
        ratio = (2 * n_documents + 2) / (2 * doc_frequencies + 1)
        return np.floor(1000 * np.log(ratio)).astype(np.int64)

    def length_percents(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return length norms (100 at average length), using Python ints to avoid overflow."""
        scaled_lengths = self.b * lengths.astype(object) * n_documents // n_terms
        return 100 - self.b + scaled_lengths.astype(np.int64)

    def saturations(self, counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, scaled by one million."""
        return 10**9 * counts // (1000 * counts + self.k1 * length_norms)


@dataclass(frozen=True)
class _QueryBlock:
    """Broadcast state that a task needs to score documents against a block of queries."""

    item_ids: np.ndarray
    graph: SharingGraph
    weights: np.ndarray
    n_documents: int
    n_terms: int


def search(
    docs: DataFrame,
    items: DataFrame,
    top: int = 50,
    scoring: Bm25 = Bm25(),
    block_terms: int = 200_000,
) -> DataFrame:
    """Return `rank`, `doc_id` and `score` of the `top` documents scoring above 0 per `item_id`.

    Each distinct term in an item's `text` counts once, and rows with the same `item_id` form one
    item. Texts are never truncated; null or empty texts have no terms and produce no results.
    Ties are broken by ascending `doc_id`, and duplicate rows in `docs` count as separate documents.
    Rows with a null id and all other columns are dropped.

    A block contains at most `block_terms` terms plus those of the longest item. This bounds the
    data collected and broadcast without affecting the results.
    """
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    candidates_path = scratch_path(spark, "candidates")
    spark.createDataFrame([], _CANDIDATE_SCHEMA).limit(0).write.parquet(candidates_path)
    for terms in _partition_into_blocks(
        materialize(extract_item_terms(items)), block_terms
    ):
        with short_lived_scratch(spark):
            _write_candidates(docs, terms.toArrow(), top, scoring, candidates_path)

    # Take the top k per salted bucket first, so no single task gets all of an item's candidates.
    candidates = spark.read.schema(_CANDIDATE_SCHEMA).parquet(candidates_path)
    salted = candidates.withColumn(
        "lane", pmod(xxhash64("doc_id"), lit(_MERGE_BUCKETS))
    )
    top_candidates = _select_top_k(
        _select_top_k(salted, ["item_id", "lane"], top), ["item_id"], top
    )
    return top_candidates.select("item_id", "rank", "doc_id", "score")


def extract_item_terms(items: DataFrame) -> DataFrame:
    """Return the distinct (`item_id`, `term`) pairs."""
    term = explode(map_texts(_tokenize, _TERM_LISTS, "text")).alias("term")
    item_terms = items.dropna(subset="item_id").select(
        col("item_id").cast("long"), term
    )
    return item_terms.filter("term != ''").distinct()


def _partition_into_blocks(terms: DataFrame, block_terms: int) -> Iterator[DataFrame]:
    """Hash-partition items into blocks, doubling the block count until all fit the size limit."""
    item_sizes = terms.groupBy("item_id").count()
    total_terms, max_item_terms = item_sizes.agg(F.sum("count"), F.max("count")).first()
    n_blocks = ceil((total_terms or 0) / block_terms)
    while n_blocks > 1:
        block_col = pmod(xxhash64("item_id"), lit(n_blocks))
        block_sizes = dict(item_sizes.groupBy(block_col).sum("count").collect())
        if max(block_sizes.values()) <= block_terms + max_item_terms:
            yield from (
                terms.filter(block_col == block_id) for block_id in sorted(block_sizes)
            )
            return
        n_blocks *= 2
    if total_terms:
        yield terms


def _write_candidates(
    docs: DataFrame, terms: pa.Table, top: int, scoring: Bm25, path: str
) -> None:
    sc = docs.sparkSession.sparkContext
    terms = terms.sort_by([("item_id", "ascending"), ("term", "ascending")])
    encoded_terms = terms["term"].cast(pa.string()).combine_chunks().dictionary_encode()
    item_ids, query_lengths = np.unique(terms["item_id"], return_counts=True)
    queries = Ragged(
        encoded_terms.indices.to_numpy(), lengths_to_offsets(query_lengths)
    ).rows()

    vocabulary = sc.broadcast(encoded_terms.dictionary)
    term_counts = map_texts(
        lambda texts: _count_terms(texts, vocabulary.value), _TERM_COUNTS, "text"
    )
    postings = materialize(
        docs.select("doc_id", inline(array(term_counts))).filter("length > 0")
    )
    n_documents, n_terms = postings.agg(count("*"), F.sum("length")).first()
    doc_counts = (
        postings.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_frequencies = np.zeros(len(encoded_terms.dictionary), np.int64)
    doc_frequencies[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()

    filtered_queries = [query[doc_frequencies[query] > 0].tolist() for query in queries]
    graph = SharingGraph.mine(filtered_queries, len(doc_frequencies))
    weights = scoring.weights(doc_frequencies, n_documents)
    block = sc.broadcast(_QueryBlock(item_ids, graph, weights, n_documents, n_terms))
    candidates = postings.mapInArrow(
        partial(_score_partition_top_k, block, scoring, top), _CANDIDATE_SCHEMA
    )
    candidates.write.mode("append").parquet(path)
    vocabulary.destroy()
    block.destroy()


def _tokenize(texts: pa.StringArray) -> pa.ListArray:
    """Split each text into normalized terms. The result may contain empty strings."""
    raw_bytes = as_ragged(texts)
    return _split_on_whitespace(
        Ragged(_BYTE_NORMALIZATION_TABLE[raw_bytes.values], raw_bytes.offsets)
    )


def _split_on_whitespace(normalized: Ragged) -> pa.ListArray:
    return pc.ascii_split_whitespace(as_binary(normalized).view(pa.string()))


def _count_terms(texts: pa.StringArray, vocabulary: pa.StringArray) -> pa.StructArray:
    """Return each text's total term count and the frequencies of its in-vocabulary terms."""
    lengths, packed_keys, counts = np.zeros(len(texts), np.int64), [], []
    for lists in _tokenize_by_window(as_ragged(texts)):
        term_ids = pc.index_in(lists.values, vocabulary).fill_null(-1).to_numpy()
        terms = Ragged(term_ids, lists.offsets.to_numpy())
        lengths += terms.totals(pc.binary_length(lists.values).to_numpy() > 0)
        window_keys, window_counts = np.unique(
            (terms.owners << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        packed_keys.append(window_keys)
        counts.append(window_counts)
    packed_keys, inverse = np.unique(np.concatenate(packed_keys), return_inverse=True)
    counts = np.bincount(inverse, np.concatenate(counts))
    offsets = lengths_to_offsets(np.bincount(packed_keys >> 32, minlength=len(texts)))
    lists = (
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (packed_keys, counts)
    )
    return struct_array(_TERM_COUNTS, lengths, *lists)


def _tokenize_by_window(texts: Ragged) -> Iterator[pa.ListArray]:
    """Tokenize like `_tokenize`, one byte window at a time. Windows end on term boundaries."""
    normalized = _BYTE_NORMALIZATION_TABLE[texts.values]
    start = 0
    buffer = normalized.tobytes()
    while (stop := buffer.find(b" ", start + SLICE_BYTES)) >= 0:
        yield _split_on_whitespace(Ragged(normalized, texts.offsets.clip(start, stop)))
        start = stop
    yield _split_on_whitespace(Ragged(normalized, texts.offsets.clip(start)))


def _score_partition_top_k(
    shared: Broadcast, scoring: Bm25, top: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block: _QueryBlock = shared.value
    accumulator = _TopKAccumulator(len(block.item_ids), top)
    for batch in batches:
        terms = Ragged(
            batch["terms"].values.to_numpy(), batch["terms"].offsets.to_numpy()
        )
        cells_per_doc = block.graph.size + terms.totals(
            block.graph.consumers.lengths[terms.values]
        )
        for rows in bounded_ranges(cells_per_doc, _CELLS_PER_BATCH):
            accumulator.offer(
                _scores(block, scoring, batch[rows]), batch["doc_id"][rows].to_numpy()
            )
    query_idx, doc_id, score = accumulator.best()
    yield pa.record_batch(
        {"item_id": block.item_ids[query_idx], "doc_id": doc_id, "score": score}
    )


def _scores(block: _QueryBlock, scoring: Bm25, docs: pa.RecordBatch) -> np.ndarray:
    terms_per_doc = docs["terms"].value_lengths().to_numpy()
    terms = Ragged(
        docs["terms"].flatten().to_numpy(), lengths_to_offsets(terms_per_doc)
    )
    counts = docs["counts"].flatten().to_numpy().astype(np.int64)
    length_norms = scoring.length_percents(
        docs["length"].to_numpy(), block.n_documents, block.n_terms
    )
    saturations = scoring.saturations(counts, length_norms[terms.owners])
    return block.graph.totals(terms, block.weights[terms.values] * saturations)


class _TopKAccumulator:
    """Track the top k documents per query, skipping scores below the current k-th best."""

    def __init__(self, n_queries: int, top: int):
        self._top = top
        self._least = np.ones(n_queries, np.int64)
        self._offers = [np.zeros((3, 0), np.int64)]
        self._waiting = 0

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        query_idx, doc_idx = np.nonzero(scores >= self._least[:, None])
        self._offers.append(
            np.stack([query_idx, doc_ids[doc_idx], scores[query_idx, doc_idx]])
        )
        self._waiting += len(query_idx)
        if self._waiting > self._top * len(self._least):
            self._offers, self._waiting = [self.best()], 0

    def best(self) -> np.ndarray:
        """Return the top k per query as three rows: query index, document id and score."""
        query_idx, doc_id, score = candidates = np.concatenate(self._offers, axis=1)
        query_idx, _, score = candidates = candidates[
            :, np.lexsort((doc_id, -score, query_idx))
        ]
        rank = 1 + np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        self._least[query_idx[rank == self._top]] = score[rank == self._top]
        return candidates[:, rank <= self._top]


def _select_top_k(
    candidates: DataFrame, partition_cols: list[str], top: int
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(desc("score"), "doc_id")
    return candidates.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= top
    )
