"""Tests for operator execution behavior that matters only on a large or unreliable cluster."""

import pickle
import re

import pytest

from mailframe.llm import queries
from mailframe.llm.fingerprints import fingerprint_documents
from mailframe.llm.languages import fit_languages, identify_languages
from mailframe.llm.quality_rules import drop_low_quality
from mailframe.llm.secret_scan import calibrate_scanner, redact_secrets
from mailframe.llm.sharding import ShardTable, assign_shards
from mailframe.llm.toxicity import drop_toxic
from tests.support.rows import to_multiset


def find_expensive_operators(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"\bExchange|ArrowEvalPython|MapInArrow|BatchEvalPython", plan)


@pytest.mark.parametrize(
    ("query", "step"),
    [
        (queries.toxicity_scores, "ArrowEvalPython"),
        (queries.piece_ids, "ArrowEvalPython"),
        (queries.quality_grades, "ArrowEvalPython"),
        (queries.secret_spans, "ArrowEvalPython"),
        (queries.packed_pieces, "MapInArrow"),
    ],
)
def test_final_pass_has_one_python_operator_and_no_shuffle(
    spark, data_dirs, query, step
):
    assert find_expensive_operators(query(spark, data_dirs["small"])) == [step]


def test_filtering_fingerprinting_and_shard_assignment_do_not_shuffle(spark, data_dirs):
    docs = queries.read_documents(spark, data_dirs["small"])
    assert find_expensive_operators(drop_low_quality(docs)) == ["ArrowEvalPython"]
    assert find_expensive_operators(fingerprint_documents(docs)) == ["ArrowEvalPython"]
    assert (
        find_expensive_operators(assign_shards(docs, ShardTable.numbered(4, 401))) == []
    )


def test_streaming_with_pickled_models_matches_batch_results(
    spark, data_dirs, tmp_path
):
    input_dir = data_dirs["small"]
    docs = queries.read_documents(spark, input_dir)
    models = (
        queries.toxicity_model(spark, input_dir),
        calibrate_scanner(docs),
        fit_languages(docs),
    )

    def clean_documents(df, toxicity_model, scanner, language_model):
        return identify_languages(
            redact_secrets(drop_toxic(df, toxicity_model), scanner), language_model
        )

    stream = spark.readStream.schema(docs.schema).parquet(
        input_dir, pathGlobFilter="documents.*"
    )
    writer = clean_documents(stream, *pickle.loads(pickle.dumps(models))).writeStream
    output_dir = str(tmp_path / "output")
    checkpoint_dir = str(tmp_path / "progress")
    writer.trigger(availableNow=True).start(
        output_dir, checkpointLocation=checkpoint_dir
    ).awaitTermination()
    assert to_multiset(spark.read.parquet(output_dir)) == to_multiset(
        clean_documents(docs, *models)
    )
