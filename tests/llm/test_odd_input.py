"""Test how every operator handles edge-case rows, empty tables and extra columns."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from mailframe.llm import queries
from mailframe.llm.batches import SLICE_BYTES
from mailframe.llm.fingerprints import fingerprint_documents
from mailframe.llm.grading import fit_grades, grade_documents
from mailframe.llm.languages import fit_languages, identify_languages
from mailframe.llm.near_duplicates import near_duplicate_groups
from mailframe.llm.packing import pack_documents
from mailframe.llm.pieces import PieceModel, encode_documents
from mailframe.llm.quality_rules import judge_quality
from mailframe.llm.secret_scan import calibrate_scanner, find_secrets
from mailframe.llm.sharding import ShardTable, assign_shards
from mailframe.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    create_edge_case_documents,
    prose,
    vocabulary_file,
)
from tests.support.rows import to_multiset


def make_labels(docs: DataFrame, label_col: str) -> DataFrame:
    return docs.select("doc_id", pmod("doc_id", 2).alias(label_col))


OPERATORS = {
    "toxicity": lambda docs: docs.withColumn(
        "score", fit_toxicity(docs, make_labels(docs, "toxic")).score()
    ),
    "pieces": lambda docs: encode_documents(
        docs, PieceModel.load(docs.sparkSession, vocabulary_file("piece_bpe_32k.model"))
    ),
    "quality rules": judge_quality,
    "packing": lambda docs: pack_documents(
        docs, queries.word_tokenizer_config()
    ).filter("start = 0"),
    "languages": lambda docs: identify_languages(docs, fit_languages(docs)),
    "fingerprints": fingerprint_documents,
    "sharding": lambda docs: assign_shards(docs, ShardTable.numbered(3, 101)),
    "grading": lambda docs: grade_documents(
        docs, fit_grades(docs, make_labels(docs, "grade")), 1
    ),
    "secrets": lambda docs: find_secrets(docs, calibrate_scanner(docs)),
    "near duplicates": near_duplicate_groups,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_empty_input(spark, name):
    docs = create_edge_case_documents(spark)
    result_df = OPERATORS[name](docs)
    empty_result_df = OPERATORS[name](docs.limit(0))
    rows = result_df.collect()

    expected_df = (
        docs.select("doc_id").distinct().dropna() if name == "near duplicates" else docs
    )
    assert to_multiset(rows, ["doc_id"]) == to_multiset(expected_df, ["doc_id"])
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert all(
        row[CONFLICTING_COLUMN_NAMES[-1]] == "mine"
        for row in rows
        if CONFLICTING_COLUMN_NAMES[-1] in row
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_all_null_columns(spark, name):
    nulls_df = spark.range(3, numPartitions=1).select(
        col("id").alias("doc_id"),
        *(
            lit(None).cast("string").alias(column)
            for column in ("text", "lang", "source")
        ),
    )
    assert len(OPERATORS[name](nulls_df).collect()) == 3


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_text_larger_than_slice_size(spark, name):
    texts = [prose(1), prose(2, SLICE_BYTES // 5), prose(3)]
    assert len(texts[1]) > SLICE_BYTES
    assert to_multiset(
        OPERATORS[name](documents(spark, texts)), ["doc_id"]
    ) == to_multiset([(0,), (1,), (2,)])
