"""Small test corpora. All prose, insults and credentials in these tests are synthetic."""

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailframe.llm.queries import DOCUMENTS
from tests.support.rows import create_df

SYLLABLES = "ba ko ri tu men sal do vi ne por lu sha ge mi ta wen".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  two   words  ",
    "Grüße, naïve ΣΊΣΥΦΟΣ İstanbul é ́x\xa0y\N{EM SPACE}z\x1cq\x85r",
    "日本語のテキストです。😀😀 𝒳\x00\x01 \x01 end",
    "line\r\nline\r\nline\n\n \nline",
    "it's <|endoftext|> <s> 12345 !!! ...",
    "a" * 5_000,
]

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    """score kept KEPT_ slot shard ids n_tokens n_words base_failed distance group
vector center row place label toxic grade turn size count secrets tree signature bucket component_id
n_shingles lang_pred expected_grade start length part _word _bits dotted.name""".split()
)


def prose(seed: int, words: int = 120, syllables: list[str] = SYLLABLES) -> str:
    """Generate sentences and lines of random synthetic words."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [36, 3, 1])[0] for word in random_words
    ).strip()


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def document(doc_id: int | None, text: str | None, lang="en", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def create_documents_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, DOCUMENTS, rows).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_documents_df(
        spark, (document(*id_and_text) for id_and_text in enumerate(texts))
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, unusual and long texts, ties, duplicates and conflicting columns."""
    rows = [
        document(*id_and_text)
        for id_and_text in enumerate([*EDGE_CASE_TEXTS, prose(1, 60_000)])
    ]
    rows += [document(100, prose(2)), document(100, prose(2)), document(101, prose(2))]
    rows += [
        document(None, prose(3)),
        document(102, prose(4), None, None),
        dict.fromkeys(rows[0]),
    ]
    return create_documents_df(spark, rows).select(
        "*", *(lit("mine").alias(n) for n in CONFLICTING_COLUMN_NAMES)
    )


def to_string_array(texts: Iterable[str | None]) -> pa.StringArray:
    return pa.array([text or "" for text in texts], pa.string())


def collect_in_id_order(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def vocabulary_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def run_sql(statement: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(statement).fetchall()
