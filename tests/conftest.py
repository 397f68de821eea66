import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from mailframe.sources.store import MailStore
from tests.support.awkward_mail import EDGE_CASE_TABLES
from tests.support.plans import LARGE_DATA_SPARK_CONF, Write
from tests.support.rows import write_tables
from tests.support.tangled_mail import generate_random_tables

# Each seed adds a random dataset with many key collisions.
TANGLE_SEEDS = os.environ.get("TANGLE_SEEDS", "").split()

# Reduce the compilation and bookkeeping overhead of thousands of tiny jobs. Results are unaffected.
SMALL_DATA_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 "
    "-XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "10",
    "spark.ui.retainedStages": "200",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.LocalFs",
}


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving, to expose time zone dependencies.

    Paths under viewfs://cluster/disk resolve to local paths, but only through Hadoop.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.enabled", "false")
        .config("spark.hadoop.fs.viewfs.mounttable.cluster.link./disk", "file:///")
        .config(map=SMALL_DATA_SPARK_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    drop_hadoop_defaults(session._jsc.hadoopConfiguration())
    return session


def drop_hadoop_defaults(hadoop_conf) -> None:
    """Drop Hadoop's ~1,000 defaults. Copying them to every task takes a third of a tiny job's time."""
    load_defaults_field = hadoop_conf.getClass().getDeclaredField("loadDefaults")
    load_defaults_field.setAccessible(True)
    load_defaults_field.setBoolean(hadoop_conf, False)
    hadoop_conf.reloadConfiguration()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the input directories of the generated, edge-case, empty and random datasets."""
    generated_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(generated_dir / "sf0.001"),
        "medium": str(generated_dir / "sf0.01"),
        "large": str(generated_dir / "sf0.1"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
        **{
            seed: write_tables(
                tmp_path_factory.mktemp("tangled"), generate_random_tables(int(seed))
            )
            for seed in TANGLE_SEEDS
        },
    }


@pytest.fixture(params=["medium", "awkward", *TANGLE_SEEDS])
def data_dir(request, data_dirs) -> str:
    """Parametrize a test over the datasets used to compare results."""
    return data_dirs[request.param]


@pytest.fixture
def store(spark, tmp_path) -> MailStore:
    return MailStore.create(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_huge(spark):
    for name, value in LARGE_DATA_SPARK_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_DATA_SPARK_CONF:
        spark.conf.unset(name)


@pytest.fixture
def writes(monkeypatch) -> list[Write]:
    """Record every table write, including intermediate tables."""
    recorded_writes = []

    def spy_on(write_method):
        def wrapper(writer, *args, **kwargs):
            recorded_writes.append(Write.of(writer._df))
            return write_method(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return recorded_writes
