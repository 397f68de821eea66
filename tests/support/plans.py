"""Helpers for inspecting Spark physical plans and input metrics."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# These settings make Spark plan small inputs as it would large ones.
LARGE_DATA_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    # AQE splits skewed partitions by map task, so the upstream stage must keep multiple tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.maxMetadataStringLength": "2000",
}


class Write(NamedTuple):
    """The physical plan and shuffled columns of a table write."""

    plan: str
    shuffled: set[str]

    @classmethod
    def of(cls, df: DataFrame) -> "Write":
        return cls(physical_plan(df), shuffled_columns(df))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> set[str]:
    formatted_plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", formatted_plan)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its tasks read from files."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    empty_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)

    def get_input_records_by_stage() -> dict[int, int]:
        sc.listenerBus().waitUntilEmpty()
        stages = sc.statusStore().stageList(None, False, False, empty_quantiles, None)
        java_stages = jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
        return {stage.stageId(): stage.inputRecords() for stage in java_stages}

    last_stage_id = max(get_input_records_by_stage(), default=-1)
    action()
    return sum(
        count
        for stage_id, count in get_input_records_by_stage().items()
        if stage_id > last_stage_id
    )
