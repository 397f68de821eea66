"""Date header parsing and timestamp arithmetic.

Spark's built-ins (`date_format`, `unix_timestamp`, `date_trunc`) convert TIMESTAMP_NTZ values
through the session time zone, which shifts them around daylight saving transitions. The functions
in this module avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    create_map,
    floor,
    length,
    lit,
    lower,
    lpad,
    make_dt_interval,
    regexp_extract_all,
    regexp_replace,
    split,
    trunc,
    try_element_at,
    try_make_timestamp_ntz,
    when,
)

from mailframe.functions.columns import let

# Month abbreviations, and UTC offsets in hours for the named non-UTC time zones (RFC 5322).
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
ZONE_OFFSET_HOURS = {
    "edt": -4,
    "est": -5,
    "cdt": -5,
    "cst": -6,
    "mdt": -6,
    "mst": -7,
    "pdt": -7,
    "pst": -8,
}

_DATE_HEADER = (
    r"\s*+(?:[a-z]{3}\s*+,\s*+)?"
    r"(\d{1,2})\s++([a-z]{3})\s++(\d{4}|\d{2})\s++"
    r"(\d{1,2}):([0-5]\d)(?::([0-5]\d))?\s*+"
    r"(?:([+-])(\d\d)([0-5]\d)|([a-z]++))?\s*+"
    r"(?:\((.*)\))?\s*+"
)
_MAX_OFFSET_MINUTES = 18 * 60


def time_literal(value: date) -> Column:
    """Convert a date or naive datetime to a TIMESTAMP_NTZ literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds as an exact, signed decimal."""
    return (end - start).cast("decimal(18,6)")


def decimal_epoch_seconds(time: Column) -> Column:
    return seconds_between(time_literal(date(1970, 1, 1)), time)


def epoch_seconds(time: Column) -> Column:
    return floor(decimal_epoch_seconds(time)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    return time_literal(date(1970, 1, 1)) + make_dt_interval(secs=seconds)


def month_start(time: Column | str) -> Column:
    return trunc(time, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def format_year(time: Column | str) -> Column:
    return lpad(F.year(time).cast("string"), 4, "0")


def format_month(time: Column | str) -> Column:
    return lpad(F.month(time).cast("string"), 2, "0")


def parse_date_header(header: Column | str) -> Column:
    """Parse a Date header into a UTC timestamp, or null if missing, malformed or out of range.

    The weekday, seconds, time zone and one trailing comment are optional. Two-digit years map to
    1950-2049. A missing or unknown time zone name defaults to UTC.
    """
    # Capture all 11 fields in one match. Leading zeros keep missing numeric fields castable.
    fields = regexp_replace(
        header,
        rf"(?is)\A(?:{_DATE_HEADER}\z|.*)",
        "0$1,$2,0$3,0$4,0$5,0$6,$7,0$8,0$9,$10,$11",
    )
    return let(
        let(split(lower(fields), ",", 11), _utc_time), _null_if_year_out_of_range
    )


def _utc_time(fields: Column) -> Column:
    (
        day,
        month,
        year,
        hour,
        minute,
        second,
        sign,
        zone_hh,
        zone_mm,
        zone_name,
        comment,
    ) = (fields[i] for i in range(11))
    parsed_year = year.cast("int")
    century = when(length(year) > 3, 0).when(parsed_year < 50, 2000).otherwise(1900)
    local_time = try_make_timestamp_ntz(
        parsed_year + century,
        _look_up(month, {name: number for number, name in enumerate(MONTHS, start=1)}),
        *(part.cast("int") for part in (day, hour, minute, second)),
    )
    zone_minutes = zone_hh.cast("int") * 60 + zone_mm.cast("int")
    utc_offset = coalesce(
        _look_up(zone_name, ZONE_OFFSET_HOURS) * 60,
        when(sign == "-", -zone_minutes).otherwise(zone_minutes),
    )
    is_valid = (zone_minutes <= _MAX_OFFSET_MINUTES) & _has_balanced_parentheses(
        comment
    )
    return when(is_valid, local_time - make_dt_interval(mins=utc_offset))


def _has_balanced_parentheses(text: Column) -> Column:
    """Check that parentheses are balanced, as a single comment requires. Rejects 'a) junk (b'."""

    def update_depth(depth: Column, parenthesis: Column) -> Column:
        return (
            when(depth < 0, depth)
            .when(parenthesis == "(", depth + 1)
            .otherwise(depth - 1)
        )

    has_no_parentheses = ~text.contains("(") & ~text.contains(")")
    parentheses = regexp_extract_all(text, lit("[()]"), 0)
    return has_no_parentheses | (aggregate(parentheses, lit(0), update_depth) == 0)


def _null_if_year_out_of_range(time: Column) -> Column:
    return when(F.year(time).between(1, 9999), time)


def _look_up(key: Column, mapping: dict[str, int]) -> Column:
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_col, key)
