import random
from itertools import combinations

import numpy as np
import pytest

from mailframe.llm import near_duplicates, queries
from mailframe.llm.definitions import NEAR_DUPLICATE_COMPONENTS_SQL
from mailframe.llm.minhash import MinHash
from mailframe.llm.near_duplicates import (
    TaskLimits,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    documents,
    prose,
    run_sql,
    to_string_array,
    create_documents_df,
    replace_random_words,
    split_words,
)
from tests.support.rows import to_multiset


def numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def reference_duplicate_groups(texts: list, shingle_size: int) -> list[tuple]:
    tokenized = (
        [word.encode().lower() for word in split_words(text)] for text in texts
    )
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    group_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and group_ids[i] != group_ids[j]
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingle_sets[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(texts))
    ]


def make_near_duplicate_texts() -> list:
    """Build exact duplicates, a cluster with outliers, an edit chain, a shared prefix and threshold cases."""
    base, chain = prose(1, 200), [prose(2, 200)]
    for seed in range(40):
        chain.append(replace_random_words(chain[-1], 3, seed))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *[prose(3)] * 30,
        prose(3).upper(),
        "É x",
        "é x",
        "ONE",
    ]
    texts += [replace_random_words(base, seed % 16, seed) for seed in range(200)]
    texts += [
        f"{prose(4, 100)} {prose(seed, 12 + seed % 20)}" for seed in range(100, 160)
    ]
    texts += [numbered_words(0, n, "a") for n in (41, 51)] + [
        numbered_words(0, 44, "b")
    ]
    texts += [
        numbered_words(0, 54, "b"),
        numbered_words(0, 43, "c"),
        numbered_words(0, 54, "c"),
    ]
    texts += [prose(5, 20_000), replace_random_words(prose(5, 20_000), 200, 1)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "sizes"),
    [(2, TaskLimits(12, 8, 2_000)), (5, TaskLimits(12, 8, 2_000)), (5, TaskLimits())],
)
def test_groups_match_all_pairs_reference_regardless_of_task_limits(spark, size, sizes):
    texts = make_near_duplicate_texts()
    groups_df = near_duplicate_groups(
        documents(spark, texts), MinHash(shingle_words=size), sizes
    )
    assert sorted(groups_df.collect()) == reference_duplicate_groups(texts, size)


def test_variants_similar_only_to_original_produce_few_candidate_rows(
    spark, monkeypatch
):
    candidate_counts = []
    original_confirmed_links = near_duplicates._confirmed_links

    def confirmed_links_spy(candidates_df, **kwargs):
        candidate_counts.append(candidates_df.count())
        return original_confirmed_links(candidates_df, **kwargs)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", confirmed_links_spy)
    original = numbered_words(0, 200)
    texts = [replace_random_words(original, 4, seed) for seed in range(2_000)] + [
        original
    ]
    groups_df = near_duplicate_groups(documents(spark, texts), sizes=TaskLimits(64, 32))
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert sum(candidate_counts) < 2.5 * len(texts)


def test_distinguishes_texts_with_shared_footer_at_linear_cost(spark, monkeypatch):
    candidate_counts = []
    pair_counts = []
    original_confirmed_links = near_duplicates._confirmed_links
    original_tiles = near_duplicates._tiles

    def confirmed_links_spy(candidates_df, **kwargs):
        candidate_counts.append(candidates_df.count())
        return original_confirmed_links(candidates_df, **kwargs)

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        pair_counts.append(
            tiles_df.selectExpr("sum(size(left) * size(nvl(right, left)))").first()[0]
            or 0
        )
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_confirmed_links", confirmed_links_spy)
    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    footer = numbered_words(0, 101)
    texts = [f"{numbered_words(0, 20, f'{n}-')} {footer}" for n in range(4_000)]
    groups_df = near_duplicate_groups(
        documents(spark, [*texts, "x " + texts[7]]), MinHash(2)
    )
    assert groups_df.filter("NOT kept").select("doc_id", "component_id").collect() == [
        (4_000, 7)
    ]
    assert sum(candidate_counts) < 4 * len(texts) and sum(pair_counts) < 20 * len(texts)


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shared", [0, 50, 80, 100])
def test_jaccard_estimates_are_corrected_for_hash_collisions(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    num_exclusive_words = (100 - shared) // 2
    left, right = (
        minhash.sketch(
            to_string_array(numbered_words(*bounds, f"{n}-") for n in range(300))
        )
        for bounds in ((0, 100 - num_exclusive_words), (num_exclusive_words, 100))
    )
    left, right = (
        minhash.signature_matrix(sketch.field("signature")) for sketch in (left, right)
    )
    assert left.shape == (300, 256 * bits // 64)
    assert minhash.estimate(left, right).mean() == pytest.approx(
        shared / 100, abs=0.012
    )


@pytest.mark.parametrize("union", [5, 200])
def test_pairs_at_threshold_pass_lsh_band_and_signature_filters(union):
    minhash = MinHash(shingle_words=1)
    left, right = (
        minhash.sketch(
            to_string_array(numbered_words(0, stop, f"{n}-") for n in range(3_000))
        )
        for stop in (union * 4 // 5, union)
    )
    buckets, signatures = (
        [minhash.signature_matrix(sketch.field(name)) for sketch in (left, right)]
        for name in ("buckets", "signature")
    )
    assert np.equal(*buckets).any(axis=1).all()
    assert np.equal(*buckets).mean() == pytest.approx(0.8**minhash.band_rows, abs=0.01)
    assert (minhash.estimate(*signatures) >= minhash.min_estimate).all()


def test_deduplication_keeps_one_row_per_group(spark):
    text = prose(1, 300)
    near_duplicate = replace_random_words(prose(1, 300), 1, 1)
    expected_rows = [
        (-5, near_duplicate),
        (3, prose(2)),
        (4, None),
        (6, None),
        (7, ""),
        (None, text),
    ]
    duplicate_rows = [
        (2**62, text),
        (-5, near_duplicate),
        (3, "z " + prose(3)),
        (9, "z " + prose(3)),
        (4, None),
    ]
    docs = create_documents_df(
        spark, [document(*row) for row in duplicate_rows + expected_rows]
    )
    assert to_multiset(drop_near_duplicates(docs), ["doc_id", "text"]) == to_multiset(
        expected_rows
    )


def test_components_match_reference_sql_on_generated_tables(spark, data_dirs):
    expected = run_sql(NEAR_DUPLICATE_COMPONENTS_SQL, data_dirs["medium"])
    assert to_multiset(
        queries.near_duplicate_components(spark, data_dirs["medium"])
    ) == to_multiset(expected)
