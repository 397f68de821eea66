import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from mailframe.llm.stages import run_stages
from tests.llm.corpus import documents, collect_in_id_order


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def never_called(spark, docs, data_dir):
    pytest.fail("A finished stage ran again.")


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("corpus")
    documents(spark, "abcdef").write.parquet(f"{directory}/documents.parquet")
    return str(directory)


def test_failed_run_resumes_from_first_incomplete_stage(spark, corpus_dir, tmp_path):
    output_dir = f"viewfs://cluster/disk{tmp_path}/prepared"
    failing_stage = make_filter_stage(
        assert_true(col("doc_id") < 4, "power cut").isNull()
    )
    with pytest.raises(PySparkException, match="power cut"):
        stages = [
            ("even", make_filter_stage("doc_id % 2 = 0")),
            ("late", failing_stage),
        ]
        run_stages(spark, stages, corpus_dir, output_dir)

    stages = [("even", never_called), ("late", make_filter_stage("doc_id > 0"))]
    results = run_stages(spark, stages, corpus_dir, output_dir)
    assert [(result.name, result.rows) for result in results] == [
        ("even", 3),
        ("late", 2),
    ]
    assert collect_in_id_order(spark.read.parquet(results[-1].path), "text") == [
        "c",
        "e",
    ]

    stages = [("even", never_called), ("late", never_called)]
    assert run_stages(spark, stages, f"{corpus_dir}/", output_dir) == results


def test_empty_output_propagates_to_downstream_stages(spark, corpus_dir, tmp_path):
    stages = [
        ("none", make_filter_stage("false")),
        ("all", make_filter_stage("text IS NOT NULL")),
    ]
    results = run_stages(spark, stages, corpus_dir, str(tmp_path))
    assert [result.rows for result in results] == [0, 0]


def test_rejects_existing_output_when_upstream_stages_differ(
    spark, corpus_dir, tmp_path
):
    last_stage = ("last", make_filter_stage("true"))
    run_stages(
        spark,
        [("even", make_filter_stage("doc_id % 2 = 0")), last_stage],
        corpus_dir,
        str(tmp_path),
    )
    with pytest.raises(ValueError, match="another run"):
        run_stages(
            spark,
            [("odd", make_filter_stage("doc_id % 2 = 1")), last_stage],
            corpus_dir,
            str(tmp_path),
        )
