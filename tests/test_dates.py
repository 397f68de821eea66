from datetime import UTC, datetime, timedelta, timezone
from email.utils import format_datetime

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mailframe.functions.times import parse_date_header
from mailframe.operators.reports import sent_years
from mailframe.schemas import MESSAGES
from tests.support.rows import create_df, message

VALID_DATES = {
    "Wed, 01 Apr 2015 10:00:00 +0000": "2015-04-01 10:00:00",
    "Wed, 1 Apr 2015 10:00:00 -0800 (PST)": "2015-04-01 18:00:00",
    "01 apr 2015 9:05 +0530": "2015-04-01 03:35:00",
    "Thu, 31 Dec 2015 23:30:00 -0500": "2016-01-01 04:30:00",
    " xyz ,\t1 APR\r\n 2015  10:00 -0330 (a (b)\r\n c) ": "2015-04-01 13:30:00",
    "1 Apr 2015 10:00:00 GMT": "2015-04-01 10:00:00",
    "1 Apr 2015 10:00:00 CEST": "2015-04-01 10:00:00",
    "1 Apr 2015 10:00:00 pdt": "2015-04-01 17:00:00",
    "1 Apr 2015 10:00:00 (PST)": "2015-04-01 10:00:00",
    "1 Apr 2015 10:00:00 (a, (b (c)) (d))": "2015-04-01 10:00:00",
    "1 Apr 15 10:00:00 EDT": "2015-04-01 14:00:00",
    "1 Apr 49 10:00": "2049-04-01 10:00:00",
    "1 Apr 50 10:00": "1950-04-01 10:00:00",
    "1 Apr 0049 10:00": "0049-04-01 10:00:00",
    "1 Apr 2015 10:00 +1800": "2015-03-31 16:00:00",
    "29 Feb 2016 23:59:59": "2016-02-29 23:59:59",
    "13 Mar 2016 02:30 +0000": "2016-03-13 02:30:00",
}

INVALID_DATES = [
    None,
    "",
    "unknown",
    "a,b,c\r\n,,,,,,,,,",
    "29 Feb 2015 10:00:00 +0000",
    "0 Apr 2015 10:00",
    "1 Okt 2015 10:00",
    "1 Apr 015 10:00",
    "1 Apr 2015 24:00",
    "1 Apr 2015 10:60",
    "1 Apr 2015 10:00:60",
    "1 Apr 2015 10:00 +1801",
    "1 Apr 2015 10:00 +0060",
    "1 Apr 2015 10:00 +0000 extra",
    "1 Jan 2016 10:00 +0000 (a) junk (b)",
    "1 Jan 2016 10:00 +0000 (a)(b)",
    "1 Jan 2016 10:00 +0000 ((a)",
    "Wed 1 Apr 2015 10:00",
    "Wednesday, 1 Apr 2015 10:00",
    "١ Apr 2015 10:00",
    "1 Apr 2015 10:00",
    "1 Jan 0000 10:00",
    "31 Dec 9999 23:00 -0500",
]


def parse_dates(spark, headers) -> dict:
    df = spark.createDataFrame(pa.table({"sent": pa.array(headers, pa.string())}))
    return dict(
        df.repartition(1)
        .select("sent", parse_date_header("sent").cast("string"))
        .collect()
    )


def test_parses_supported_date_formats(spark):
    assert parse_dates(spark, list(VALID_DATES)) == VALID_DATES


def test_malformed_and_out_of_range_dates_parse_to_null(spark):
    assert parse_dates(spark, INVALID_DATES) == dict.fromkeys(INVALID_DATES)


ZONES = st.integers(-18 * 60, 18 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
TIMES = st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1), timezones=ZONES)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(TIMES, min_size=30))
def test_formatted_timestamps_round_trip(spark, times):
    expected = {
        format_datetime(time): f"{time.astimezone(UTC):%F %T}" for time in times
    }
    assert parse_dates(spark, list(expected)) == expected


def test_current_year_defaults_to_today(spark):
    row = sent_years(create_df(spark, MESSAGES, [message(1)])).first()
    assert row == (None, None, str(datetime.now(UTC).year))
