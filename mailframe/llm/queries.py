"""Entry points that run each operator with production settings on the tables in a data directory.

The directory contains `documents.parquet`, `labels.parquet` (`doc_id` plus the 0/1 labels `quality`
and `toxic`), `benchmark.parquet` and `conversations.parquet`. Vocabulary files are read from
`tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    when,
)

from mailframe.llm.best_fit import pack_whole_documents
from mailframe.llm.grading import fit_grades, grade_documents
from mailframe.llm.languages import fit_languages, identify_languages
from mailframe.llm.lexical_search import search
from mailframe.llm.minhash import MinHash
from mailframe.llm.near_duplicates import near_duplicate_groups
from mailframe.llm.packing import TokenizerConfig, pack_documents
from mailframe.llm.pieces import PieceModel, encode_documents
from mailframe.llm.quality_rules import judge_quality
from mailframe.llm.secret_scan import BASE_KINDS, calibrate_scanner, find_secrets
from mailframe.llm.sharding import ShardTable, write_shards
from mailframe.llm.text_statistics import BASE_COUNTS
from mailframe.llm.toxicity import ToxicityModel, fit_toxicity
from mailframe.llm.training import in_fold
from mailframe.schemas import LONG, TEXT, Table
from mailframe.sources.scratch import scratch_path
from mailframe.sources.tables import read_parquet

DOCUMENTS = Table.of(
    "documents", doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)
LABELS = Table.of("labels", doc_id=LONG, quality=LONG, toxic=LONG)
BENCHMARK = Table.of("benchmark", item_id=LONG, text=TEXT)
CONVERSATIONS = Table.of("conversations", conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)
SHARDS = 64

# Spark's default batch sizes suit short rows. With full documents, a batch takes hundreds of MB.
BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def use_small_batches(spark: SparkSession) -> None:
    """Apply any BATCH_SETTINGS not already set on the session. They do not affect results."""
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return read_parquet(spark, DOCUMENTS, f"{data_dir}/documents.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    return fit_toxicity(
        read_documents(spark, data_dir), _training_labels(spark, data_dir)
    )


def word_tokenizer_config(tokenizer_dir: str | None = None) -> TokenizerConfig:
    return TokenizerConfig(
        _tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1, by_word=True
    )


def byte_tokenizer_config(tokenizer_dir: str | None = None) -> TokenizerConfig:
    return TokenizerConfig(
        _tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on 80% of the labels."""
    score = toxicity_model(spark, data_dir).score().alias("score")
    scored_df = read_documents(spark, data_dir).select(
        "doc_id", _is_label_held_out(), score
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to SentencePiece ids and decode them as a round-trip check."""
    model = PieceModel.load(
        spark, _tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_documents(docs, model).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics per document and flag rule failures and outliers as rejected."""
    verdicts_df = judge_quality(read_documents(spark, data_dir))
    return verdicts_df.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "distance")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return each piece with a checksum of its token ids."""
    pieces_df = pack_documents(
        read_documents(spark, data_dir), word_tokenizer_config(tokenizer_dir)
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 75% of the documents."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards in the scratch directory and return their shard assignments."""
    docs = read_documents(spark, data_dir)
    shard_table = ShardTable.numbered(SHARDS)
    sharded_df = write_shards(docs, shard_table, scratch_path(spark, "shards"))
    return sharded_df.select("doc_id", "shard", "slot", "n_chars")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade documents as low quality (0), good but toxic (1) or good (2), and keep grades 1-2."""
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_grades(
        docs, _training_labels(spark, data_dir).withColumn("grade", grade)
    )
    return (
        grade_documents(docs, model, min_grade=1)
        .drop("text")
        .select("*", _is_label_held_out())
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex-based matches."""
    docs = read_documents(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return find_secrets(docs, calibrate_scanner(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose two-word shingle sets have a similarity of at least 0.8."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), MinHash(shingle_words=2)
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents against each benchmark item and return the top 50 per item."""
    benchmark_df = read_parquet(spark, BENCHMARK, f"{data_dir}/benchmark.parquet")
    return search(read_documents(spark, data_dir), benchmark_df)


def whole_document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents, splitting only oversized ones, and return each piece with a checksum."""
    pieces_df = pack_whole_documents(
        read_documents(spark, data_dir), byte_tokenizer_config(tokenizer_dir)
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def _is_label_held_out() -> Column:
    return in_fold(5, 0).alias("held_out")


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, LABELS, f"{data_dir}/labels.parquet").filter(
        ~_is_label_held_out()
    )


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
