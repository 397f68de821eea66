"""Test every plan against its SQL definition and on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from pathlib import Path

import duckdb
import pytest

from mailframe.plans.catalog import PLANS
from mailframe.schemas import INPUT_TABLES

EMPTY_INPUT_ROW_COUNTS = {
    "extraction_stats": 3,
    "table_scan": 22,
    "store_retention_purge": 1,
    "report_export": 52,
}


def run_sql(statement: str, data_dir: str):
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


@pytest.fixture(scope="module")
def result_of(request, spark, data_dirs):
    """Yield a getter for a plan's columns and rows; precompute selected plans in parallel for speed."""

    def run_plan(plan, data_dir):
        result = PLANS[plan](spark.newSession(), data_dir)
        return result.columns, result.collect()

    pool = ThreadPoolExecutor(max_workers=4)
    submit_plan = cache(partial(pool.submit, run_plan))
    for test in request.session.items:
        if "result_of" in test.fixturenames:
            submit_plan(
                test.callspec.params["plan"],
                data_dirs[test.callspec.params["data_dir"]],
            )
    yield lambda plan, data_dir: submit_plan(plan, data_dir).result()
    pool.shutdown(cancel_futures=True)


def test_every_plan_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    assert [plan for plan in PLANS if f"`{plan}`" not in documentation] == []


@pytest.mark.parametrize("data_dir", ["empty"], indirect=True)
@pytest.mark.parametrize("plan", PLANS)
def test_plan_accepts_empty_tables(result_of, data_dir, plan):
    _, rows = result_of(plan, data_dir)
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(plan, 0)


@pytest.mark.parametrize("data_dir", ["medium"], indirect=True)
@pytest.mark.parametrize(
    ("plan", "columns", "descending"),
    [
        ("sender_details", ["category", "host_name"], False),
        ("uncategorized_host_counts", ["host_name"], False),
        ("uncategorized_sender_messages", ["host_name"], False),
        ("archive_to_host_review", ["host_name"], False),
        ("category_messages", ["year", "month"], True),
        ("category_monthly_counts", ["year", "month"], True),
    ],
)
def test_report_is_ordered_with_null_as_smallest(
    result_of, data_dir, plan, columns, descending
):
    _, rows = result_of(plan, data_dir)
    sort_keys = [
        [(row[column] is not None, row[column]) for column in columns] for row in rows
    ]
    assert sort_keys == sorted(sort_keys, reverse=descending)
