"""Checkpointed pipeline runner. Rerunning an interrupted pipeline resumes it.

    OUTPUT/2-toxicity-WRITE_ID/  Parquet output of one stage attempt
    OUTPUT/2-toxicity.json       manifest with the successful attempt, its input and its row count

A manifest is published atomically and only after its table is written, so partial output is never
read. Nothing is overwritten or deleted.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from mailframe.llm.queries import read_documents
from mailframe.sources.folders import Folder

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


@dataclass(frozen=True)
class StageResult:
    """A completed stage that read from `source` and wrote `rows` rows to `path`."""

    name: str
    source: str
    path: str
    rows: int


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> list[StageResult]:
    """Run any incomplete stages on the documents in `data_dir` and return all stages' results.

    An output directory belongs to a single run. Raises ValueError if its tables came from a
    different input directory or different upstream stages. Changes within the input directory are
    not detected, and also require a new output directory.
    """
    output = Folder(spark.sparkContext, output_dir)
    source = Folder(spark.sparkContext, data_dir).qualified_path()
    docs = read_documents(spark, data_dir)
    results = []
    for number, (name, transform) in enumerate(stages, 1):
        manifest_file = f"{number}-{name}.json"
        if not output.exists(manifest_file):
            path = f"{output.qualified_path()}/{number}-{name}-{uuid.uuid4().hex}"
            transform(spark, docs, data_dir).write.parquet(path)
            manifest = StageResult(name, source, path, spark.read.parquet(path).count())
            output.publish_text(manifest_file, json.dumps(asdict(manifest)))
        result = StageResult(**json.loads(output.read_text(manifest_file)))
        if result.source != source:
            raise ValueError(
                f"{output_dir} holds another run: {name} read {result.source}."
            )
        results.append(result)
        docs = spark.read.parquet(result.path)
        source = result.path
    return results
