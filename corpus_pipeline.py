"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`
and `labels` tables. Every stage except the last preserves the schema of `docs`, whatever its column
names. Empty input produces empty output; other edge cases are documented on each stage.

When run as a script, it persists each stage's output and resumes an interrupted run.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from mailframe.llm.near_duplicates import drop_near_duplicates
from mailframe.llm.packing import pack_documents
from mailframe.llm.quality_rules import drop_low_quality
from mailframe.llm.queries import (
    read_documents,
    toxicity_model,
    use_small_batches,
    word_tokenizer_config,
)
from mailframe.llm.secret_scan import calibrate_scanner, redact_secrets
from mailframe.llm.stages import run_stages
from mailframe.llm.toxicity import drop_toxic
from mailframe.session import build_session
from mailframe.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source.

    A null language or source forms its own group. Duplicate rows are either all kept or all
    dropped. Very long texts are evaluated in full, using ratios rather than absolute length.
    """
    use_small_batches(spark)
    return drop_low_quality(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, using a model trained on `labels`.

    Null text is scored as empty text. Duplicate rows are either all kept or all dropped. Very long
    texts are scored in full, one window at a time.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at a five-word shingle similarity of 0.8, keeping the smallest id per cluster.

    Duplicate rows are reduced to one. Texts with no words and rows with no id are never clustered.
    Very long texts are compared on all of their shingles.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every text and update `n_chars`. All rows are kept and nulls stay null.

    Very long texts are scanned in full, and duplicate rows are redacted identically.
    """
    use_small_batches(spark)
    return redact_secrets(docs, calibrate_scanner(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows' token ids into sequences of 2,048 and return the segments with their ids.

    Null or empty text yields only the end-of-text token, and duplicate rows are each packed. Very
    long texts span as many sequences as needed.
    """
    use_small_batches(spark)
    return pack_documents(docs, word_tokenizer_config())


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("secret_scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="a shared folder; name it again to resume a run"
    )
    args = parser.parse_args()
    for result in run_stages(build_session(), STAGES, args.data_dir, args.output_dir):
        print(f"{result.name}: {result.rows:,} rows in {result.path}")


if __name__ == "__main__":
    main()
