import json
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mailframe.llm import queries
from mailframe.llm.batches import SLICE_BYTES
from mailframe.llm.best_fit import SearchLimits, pack_whole_documents, place_pieces
from mailframe.llm.bin_completion import RemainingItems, best_fit, complete_bins
from mailframe.llm.byte_tokens import ByteEncoder
from mailframe.llm.packing import assemble_sequences
from mailframe.sources.scratch import materialize
from tests.llm.corpus import (
    create_edge_case_documents,
    prose,
    to_string_array,
    vocabulary_file,
)
from tests.support.rows import to_multiset, load

FRAGMENTS = [*"ab Zé1'.\n\t\r\v\x00\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}日😀"]
FRAGMENTS += ["'s", "'ll", "  ", "<|endoftext|>"]


@cache
def definition(name: str = "byte_bpe_50k.json") -> str:
    return Path(vocabulary_file(name)).read_text(encoding="utf-8")


@cache
def tools(described: str) -> tuple[Tokenizer, ByteEncoder]:
    return Tokenizer.from_str(described), ByteEncoder(0, described)


def plain_ids(text: str | None, described: str | None = None) -> list[int]:
    tokenizer, _ = tools(described or definition())
    return [
        *tokenizer.encode_batch_fast([text or ""], add_special_tokens=False)[0].ids,
        0,
    ]


def reference_pieces(docs: list, max_length: int) -> list[tuple]:
    """Return the expected `doc_id`, `piece`, `start`, `length` and token ID bytes of each piece."""
    pieces = []
    for doc in docs:
        ids = np.array(plain_ids(doc["text"]), "<u4")
        for piece_index, end in enumerate(range(len(ids), 0, -max_length)[::-1]):
            start = max(end - max_length, 0)
            pieces.append(
                (
                    doc["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    ids[start:end].tobytes(),
                )
            )
    return pieces


def count_sequences(pieces: list, max_length: int) -> int:
    """Count the sequences, asserting that each is contiguous from offset 0 and within `max_length`."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sequence_lengths[piece.sequence_id]
            <= max_length - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    return len(sequence_lengths)


def brute_force_min_bins(sizes: list[int], capacity: int) -> int:
    """Find the minimum number of bins by trying every ordering of the items."""

    @cache
    def solve(remaining: frozenset) -> tuple[int, int]:
        if not remaining:
            return 0, capacity
        candidates = ((solve(remaining - {last}), sizes[last]) for last in remaining)
        return min(
            (num_bins, used + size) if used + size <= capacity else (num_bins + 1, size)
            for (num_bins, used), size in candidates
        )

    return solve(frozenset(range(len(sizes))))[0]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4))
def test_splitting_texts_preserves_token_ids(texts):
    encoded = tools(definition())[1].encode(to_string_array(texts))
    assert [ids.tolist() for ids in encoded.rows()] == list(map(plain_ids, texts))


def test_text_larger_than_slice_is_fully_encoded():
    texts = ["short", (prose(1, 5_000) + " Grüße\n\n") * (SLICE_BYTES // 30_000), ""]
    assert len(texts[1]) > SLICE_BYTES
    encoded = tools(definition())[1].encode(to_string_array(texts))
    assert [ids.tolist() for ids in encoded.rows()] == list(map(plain_ids, texts))


def test_other_tokenizers_encode_without_splitting():
    prefix_space_config = json.loads(definition())
    prefix_space_config["pre_tokenizer"]["add_prefix_space"] = True
    for tokenizer_json in (
        json.dumps(prefix_space_config),
        definition("word_bpe_49k.json"),
    ):
        encoded = tools(tokenizer_json)[1].encode(
            to_string_array(["Two words,\nand more"])
        )
        assert encoded.values.tolist() == plain_ids(
            "Two words,\nand more", tokenizer_json
        )


def test_bin_completion_is_optimal_on_small_inputs_and_can_beat_best_fit():
    rng, num_improved = random.Random(3), 0
    for _ in range(400):
        capacity = rng.choice([11, 30, 100])
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(0, 10))]
        solution = complete_bins(sizes, capacity, 10**6)
        assert sorted(
            size for bin_items in solution.bins for size in bin_items
        ) == sorted(sizes)
        assert all(sum(bin_items) <= capacity for bin_items in solution.bins)
        assert solution.is_optimal and len(solution.bins) == brute_force_min_bins(
            sizes, capacity
        )
        num_improved += len(solution.bins) < len(best_fit(sizes, capacity))
    assert num_improved >= 5


@given(
    st.lists(st.integers(1, 12), max_size=3),
    st.integers(0, 4),
    st.sets(st.integers(1, 40)),
)
def test_dominance_holds_iff_a_subset_can_be_swapped_for_one_item(
    completion, slack, remaining
):
    subsets = [
        subset
        for n in range(len(completion) + 1)
        for subset in combinations(completion, n)
    ]
    swaps = [
        (subset, item) for subset in subsets for item in remaining if subset != (item,)
    ]
    expected = any(sum(subset) <= item <= sum(subset) + slack for subset, item in swaps)
    assert RemainingItems(remaining, 40).dominates(tuple(completion), slack) == expected


def test_waste_bound_proves_optimality_for_large_items_without_search():
    solution = complete_bins([60] * 500 + [50] * 100, 100, max_steps=0)
    assert solution.is_optimal and len(solution.bins) == 550


@pytest.mark.parametrize("max_steps", [0, 50, 5_000])
def test_packs_all_items_when_step_limit_is_reached(max_steps):
    sizes = random.Random(4).choices(range(202, 400, 2), k=300)
    solution = complete_bins(sizes, 1001, max_steps)
    assert Counter(
        size for bin_items in solution.bins for size in bin_items
    ) == Counter(sizes)
    assert max(map(sum, solution.bins)) <= 1001
    assert len(solution.bins) <= len(best_fit(sizes, 1001))


def test_bin_can_hold_a_thousand_small_items():
    sizes = [2] * 10_240 + [1_025] * 3 + [2] * (3 * 511 + 1)
    solution = complete_bins(sizes, 2_048, 100_000)
    assert len(solution.bins) == 14 and sum(map(len, solution.bins)) == len(sizes)
    assert len(complete_bins([2] * 10_241, 2_049, 100_000).bins) == 11


def test_keeps_incumbent_when_no_better_solution_is_found():
    incumbent = [(5, 3, 2), (4, 3, 3)]
    assert (
        complete_bins([5, 4, 3, 3, 3, 2], 10, max_steps=0, incumbent=incumbent).bins
        == incumbent
    )


def test_pooling_reclaims_capacity_wasted_by_small_groups(spark):
    lengths = random.Random(5).choices(range(20, 200), k=3_000)
    pieces = materialize(
        spark.createDataFrame(enumerate(lengths), "key long, length long")
    )
    placements = place_pieces(pieces, 512, SearchLimits(group_pieces=200)).collect()
    assert to_multiset(placements, ["key", "length"]) == to_multiset(enumerate(lengths))
    assert count_sequences(placements, 512) <= -(-sum(lengths) // 512) + 1


def test_packs_all_documents_into_minimum_number_of_sequences(spark, data_dirs):
    pieces = queries.whole_document_pieces(spark, data_dirs["small"]).collect()
    expected = reference_pieces(load(data_dirs["small"], queries.DOCUMENTS), 2048)
    assert to_multiset(row[:5] for row in pieces) == to_multiset(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    assert count_sequences(pieces, 2048) == -(
        -sum(piece.length for piece in pieces) // 2048
    )


def test_edge_case_documents_are_packed_and_assembled(spark):
    docs = create_edge_case_documents(spark)
    packed_df = pack_whole_documents(docs, queries.byte_tokenizer_config(), 300)
    pieces = packed_df.collect()
    expected = reference_pieces(docs.collect(), 300)
    assert to_multiset((*row[:4], bytes(row.ids)) for row in pieces) == to_multiset(
        expected
    )

    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed_df, 0, 300).collect()
    }
    assert len(sequences) == count_sequences(pieces, 300)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in pieces
    )

    empty_df = pack_whole_documents(docs.limit(0), queries.byte_tokenizer_config())
    assert empty_df.collect() == [] and empty_df.dtypes == packed_df.dtypes
