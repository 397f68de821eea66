from collections import Counter

import pytest
import xxhash
from pyspark.errors import AnalysisException

from mailframe.llm.sharding import ShardTable, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    documents,
    collect_in_id_order,
    create_documents_df,
)
from tests.support.rows import to_multiset


def test_slots_are_evenly_distributed_across_shards():
    assert set(Counter(ShardTable.numbered(64).owners).values()) == {1024, 1025}


def test_shard_table_matches_reference_maglev_hashing():
    preferences, shard_by_slot = {}, {}
    for name in "abcde":
        offset, step = (xxhash.xxh64_intdigest(name, seed) for seed in (0, 1))
        preferences[name] = [(offset + i * (step % 100 + 1)) % 101 for i in range(101)]
        assert sorted(preferences[name]) == list(range(101))
    for name in ("abcde" * 101)[:101]:
        shard_by_slot[
            next(slot for slot in preferences[name] if slot not in shard_by_slot)
        ] = name
    assert (
        dict(enumerate(ShardTable.fill(dict.fromkeys("edcba", 1), 101).owners))
        == shard_by_slot
    )


def test_slots_are_proportional_to_weights_and_independent_of_shard_order():
    table = ShardTable.fill({"a": 1, "b": 3, "c": 0.5}, 4_507)
    assert table == ShardTable.fill({"c": 0.5, "b": 3, "a": 1}, 4_507)
    assert Counter(table.owners) == pytest.approx(
        {"a": 1_002, "b": 3_005, "c": 501}, abs=1
    )


def test_adding_a_shard_reassigns_few_extra_slots():
    pairs = zip(ShardTable.numbered(64).owners, ShardTable.numbered(65).owners)
    assert 1 / 65 <= sum(old != new for old, new in pairs) / 65_537 < 1 / 65 + 0.01


@pytest.mark.parametrize(
    ("weights", "slots"),
    [
        ({"a": 1}, 100),
        ({"a": 1}, 2**31 - 1),
        ({}, 7),
        ({"a": 0}, 7),
        (dict.fromkeys("abc", 1), 2),
    ],
)
def test_rejects_invalid_weights_or_slot_count(weights, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(weights, slots)


def test_shard_assignment_is_balanced_and_depends_only_on_key(spark):
    table = ShardTable.numbered(8, 809)
    ids_df = spark.range(8_000).toDF("doc_id")
    sharded_df = assign_shards(ids_df, table)
    string_key_df = assign_shards(
        ids_df.repartition(3).selectExpr("*", "string(doc_id) key"), table, "key"
    )

    assert all(row.shard == table.owners[row.slot] for row in sharded_df.collect())
    assert collect_in_id_order(sharded_df, "shard") == collect_in_id_order(
        string_key_df, "shard"
    )
    assert all(
        880 < size < 1_120
        for size in Counter(collect_in_id_order(sharded_df, "shard")).values()
    )


def test_write_shards_preserves_all_rows_and_does_not_overwrite(spark, tmp_path):
    edge_case_df = create_documents_df(
        spark, [document(None, "a"), document(None, "b"), document(3, "one")]
    )
    docs = documents(spark, EDGE_CASE_TEXTS).union(edge_case_df)
    table = ShardTable.fill({"007": 1, "a/b": 1}, 101)
    written_df = write_shards(docs, table, str(tmp_path / "shards"))

    assert to_multiset(written_df, docs.columns) == to_multiset(docs)
    assert to_multiset(written_df) == to_multiset(assign_shards(docs, table))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 2
    with pytest.raises(AnalysisException):
        write_shards(docs, table, str(tmp_path / "shards"))
