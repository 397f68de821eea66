import random
import re
import time

import pyarrow as pa

from mailframe.functions.addresses import (
    ANY_ADDRESS,
    SPACED_ADDRESS,
    all_addresses,
    all_addresses_lowered,
    spaced_addresses,
)

WIDE_CASES = {
    "Ann Lee <ann@x.example>": [("ann@x.example", "Ann Lee")],
    '"Lee, Ann" <ann@x.example>': [("ann@x.example", "Lee, Ann")],
    "ann@x.example": [("ann@x.example", "")],
    "<ann@x.example>": [("ann@x.example", "")],
    "a@x.example, b@y.example": [("a@x.example", ""), ("b@y.example", "")],
    "A <a@x.example>,\r\n B <b@y.example>": [
        ("a@x.example", "A"),
        ("b@y.example", "B"),
    ],
    "Mary-Jane O'Neil <m@x.example>": [("m@x.example", "Mary-Jane O'Neil")],
    "=?utf-8?q?Jos=C3=A9?= <j@x.example>": [("j@x.example", "=?utf-8?q?Jos=C3=A9?=")],
    "Ann <Ann+Tag@Mail.X.Example>": [("Ann+Tag@Mail.X.Example", "Ann")],
    '"<b@y.example>" <a@x.example>': [("a@x.example", "<b@y.example>")],
    "A <a@x.example>, A <a@x.example>": [("a@x.example", "A"), ("a@x.example", "A")],
    "Team: a@x.example, b@y.example;": [("a@x.example", ""), ("b@y.example", "")],
    "undisclosed-recipients:;": [],
    "Root <root@localhost>": [],
}

SPACED_CASES = {
    '"Lee, Ann" <ann@x.example>': [("ann@x.example", "Lee, Ann")],
    "Ann  <ann@x.example>": [("ann@x.example", "Ann ")],
    "Ann ann@x.example": [("ann@x.example", "Ann")],
    "Mary-Jane Doe <m@x.example>": [("m@x.example", "Jane Doe")],
    "a@x.example, b@y.example": [("b@y.example", "a@x.example,")],
    "ann@x.example": [],
}

HEADER_FRAGMENTS = [
    "a@x.example",
    "B.c+d@Y-1.z",
    "Ann",
    "é",
    *"\"'<>,;:@.- \t ",
    " <",
    ", \r\n",
    "   ",
]


def collect_matches(spark, matcher, headers) -> dict:
    df = spark.createDataFrame(pa.table({"header": list(headers)})).repartition(1)
    rows = df.select("header", matcher("header")).collect()
    return {header: [tuple(match) for match in matches] for header, matches in rows}


def generate_random_headers() -> set[str]:
    rng = random.Random(1)
    return {
        "".join(rng.choices(HEADER_FRAGMENTS, k=rng.randint(1, 14)))
        for _ in range(5000)
    }


def test_all_addresses_returns_expected_matches(spark):
    assert collect_matches(spark, all_addresses, WIDE_CASES) == WIDE_CASES


def test_spaced_addresses_returns_expected_matches(spark):
    assert collect_matches(spark, spaced_addresses, SPACED_CASES) == SPACED_CASES


def test_lowercasing_preserves_display_names(spark):
    header = "Ann <Ann@X.Example>"
    assert collect_matches(spark, all_addresses_lowered, [header]) == {
        header: [("ann@x.example", "Ann")]
    }


def test_all_addresses_matches_reference_regex(spark):
    expected = {
        header: [
            (address, (quoted or unquoted).strip(" \t\r\n"))
            for quoted, unquoted, address in re.findall(ANY_ADDRESS, header, re.ASCII)
        ]
        for header in generate_random_headers()
    }
    assert collect_matches(spark, all_addresses, expected) == expected


def test_optimized_spaced_addresses_matches_reference_regex(spark):
    expected = {
        header: [
            (address, name) for name, address, *_ in re.findall(SPACED_ADDRESS, header)
        ]
        for header in generate_random_headers()
    }
    assert collect_matches(spark, spaced_addresses, expected) == expected


def test_large_headers_are_fully_matched_without_catastrophic_backtracking(spark):
    # Synthetic adversarial headers that would take a naive backtracking search many minutes.
    counts = {
        "a@x.example," * 30_000: (0, 30_000),
        "A <a@x.example>, " * 30_000: (30_000, 30_000),
        " " * 300_000: (0, 0),
        "a" + " " * 300_000 + ";": (0, 0),
        "a" + "\r\n  " * 100_000 + ";": (0, 0),
        "a" + " " * 300_000 + "b" * 300_000: (0, 0),
        "a  " * 100_000 + "b@x.example": (1, 1),
        "A <a@" + "x." * 50_000 + "example>": (1, 1),
    }
    start_time = time.monotonic()
    spaced_matches, all_matches = (
        collect_matches(spark, m, counts) for m in (spaced_addresses, all_addresses)
    )
    assert [
        (len(spaced_matches[header]), len(all_matches[header])) for header in counts
    ] == [*counts.values()]
    assert time.monotonic() - start_time < 120
