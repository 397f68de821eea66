"""Export the standard reports as CSV files.

    FOLDER/delivery-0000000002/REPORT/part-*.csv   report data, ordered by part file name
    FOLDER/delivery-0000000002.done                success marker, written after all reports

Each run supersedes the previous export without modifying its files, so readers never see a mix of
two runs.
"""

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from mailframe.functions.categories import RECRUITER
from mailframe.operators import reports, volumes
from mailframe.sources.folders import Folder

# RFC 4180 quoting. Nulls are written as empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # With the default setting, the parser drops NUL characters in quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_reports(
    messages: DataFrame,
    addresses: DataFrame,
    hosts: DataFrame,
    folder: str,
    category: str = RECRUITER,
    as_of: date | None = None,
) -> dict[str, DataFrame]:
    """Write all reports to a new export directory and return each one as read back from CSV."""
    tables = messages, addresses, hosts
    report_dfs = {
        "messages_with_recipients": reports.messages_with_recipients(
            messages, addresses
        ),
        "sender_details": reports.sender_details(*tables),
        "uncategorized_host_counts": reports.uncategorized_host_counts(*tables),
        "uncategorized_sender_messages": reports.uncategorized_sender_messages(*tables),
        "category_messages": reports.category_messages(*tables, category),
        "category_monthly_counts": volumes.monthly_counts(*tables, category),
        "sent_date_parts": reports.sent_years(messages, as_of),
    }
    export_root = Folder(messages.sparkSession.sparkContext, folder)
    previous_name = export_root.last_name("delivery-" + "[0-9]" * 10) or "delivery-0"
    export_name = f"delivery-{int(previous_name.removeprefix('delivery-')) + 1:010}"
    exported = {
        report_name: write_csv(df, f"{folder}/{export_name}/{report_name}")
        for report_name, df in report_dfs.items()
    }
    export_root.publish_text(f"{export_name}.done", "")
    return exported


def find_latest_export(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest completed export, or None if there is none."""
    marker = Folder(spark.sparkContext, folder).last_name("delivery-*.done")
    return marker and f"{folder}/{marker.removesuffix('.done')}"


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write UTF-8 CSV files with a header row to a new path and read them back losslessly."""
    df.write.options(**_CSV_OPTIONS).csv(path)
    # Spark reads "" as null by default, so set nullValue to a sentinel that matches no real value.
    read_options = {
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    }
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**_CSV_OPTIONS, **read_options)
        .csv(path)
    )


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count, null count, total bytes and minimum value per report and column.

    Byte totals and minimums are computed on the values cast to strings.
    """

    def profile_report(report_name: str) -> DataFrame:
        stat_exprs = (
            f"""struct('{column}' AS column_name, count(*) AS num_rows,
                count_if(`{column}` IS NULL) AS num_nulls,
                coalesce(sum(octet_length(string(`{column}`))), 0) AS num_bytes,
                min(string(`{column}`)) AS min_value)"""
            for column in tables[report_name].columns
        )
        stats = tables[report_name].selectExpr(
            f"array({', '.join(stat_exprs)}) AS figures"
        )
        return stats.select(lit(report_name).alias("report_name"), inline("figures"))

    return reduce(DataFrame.union, map(profile_report, tables))
