import csv
import random
from datetime import date
from pathlib import Path

from mailframe.cli import main
from mailframe.jobs.export import (
    profile_columns,
    export_reports,
    find_latest_export,
    write_csv,
)
from mailframe.plans import parsing, reporting
from mailframe.plans.workspace import read_stored_mail
from tests.support.rows import to_multiset


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*'",\\\r\n\t #aé', "\r\n", '""', "\N{BOM}", "\x00", "😀", "NULL"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(2_000)]
    texts += [None] * 200 + ["first", "long " * 300_000]
    rows = [(rng.choice(texts), rng.choice([None, 2**62]), text) for text in texts]
    df = spark.createDataFrame(rows, "first string, number long, last string")
    assert to_multiset(write_csv(df, str(tmp_path / "report"))) == to_multiset(rows)


def test_column_profile_counts_bytes_and_compares_numbers_as_strings(spark):
    df = spark.createDataFrame(
        [("é", 9), ("", 10), (None, None)], "text string, number long"
    )
    assert sorted(profile_columns({"full": df, "none": df.limit(0)}).collect()) == [
        ("full", "number", 3, 1, 3, "10"),
        ("full", "text", 3, 1, 2, ""),
        ("none", "number", 0, 0, 0, None),
        ("none", "text", 0, 0, 0, None),
    ]


def test_export_writes_complete_sorted_reports_and_supersedes_previous_export(
    spark, data_dirs, tmp_path, capsys
):
    input_dir = data_dirs["medium"]
    as_of_date = date(2018, 6, 30)
    main(["export", data_dirs["empty"], str(tmp_path)])
    reports = export_reports(
        *read_stored_mail(spark, input_dir), str(tmp_path), "shop", as_of_date
    )
    export_dir = Path(find_latest_export(spark, str(tmp_path)))

    assert capsys.readouterr().out.strip() < str(export_dir)
    assert (
        sorted(path.name for path in export_dir.iterdir()) == sorted(reports)
        and len(reports) == 7
    )
    shop_messages_df = reporting.category_messages(spark, input_dir, "shop")
    assert to_multiset(reports["category_messages"]) == to_multiset(shop_messages_df)
    assert to_multiset(reports["sent_date_parts"]) == to_multiset(
        parsing.sent_date_parts(spark, input_dir, as_of_date)
    )
    hosts = []
    for part_path in sorted(export_dir.glob("uncategorized_host_counts/*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            hosts += [row["host_name"] for row in csv.DictReader(csv_file)]
    assert hosts == [
        row[0]
        for row in reporting.uncategorized_host_counts(spark, input_dir).collect()
    ]
