"""Test secret detection and redaction. All keys and passwords here are synthetic."""

import math
import random
import re
import uuid
from hashlib import sha256
from itertools import groupby, pairwise
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase, digits

import pytest

from mailframe.llm import queries, randomness
from mailframe.llm.randomness import ENCODINGS, combined_p_value, infer_encoding
from mailframe.llm.secret_scan import calibrate_scanner, find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    prose,
    run_sql,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
NON_SECRET_STRINGS = [
    "Donaudampfschifffahrtsgesellschaft",
    "INTERNATIONALISATIONEN",
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameOrNull",
    "/usr/share/applications/defaults",
    "the-quick-brown-fox-jumps-over",
    "MAX_CONNECTIONS_PER_ACCOUNT",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
    "----------------------------",
    "00000000000000000000001",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
]


def reference_base_spans(text: str) -> list[tuple]:
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 6]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        spans += [
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


def random_strings(alphabet: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def scan_texts(spark, texts) -> list[list]:
    docs = documents(spark, texts)
    return collect_in_id_order(find_secrets(docs, calibrate_scanner(docs)), "secrets")


def test_base_spans_match_reference_regex_search(spark):
    rng = random.Random(0)
    parts = [
        "Token",
        "api_KEY",
        "passwd",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "\n",
    ]
    parts += ["AKIA", "QWERTYUI", "0123456789ab", "abc", "x.y-z", "=", "token="]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(2_000)] + EDGE_CASE_TEXTS
    actual = [
        [span for span in spans if span.kind != "random"]
        for spans in scan_texts(spark, texts)
    ]
    assert actual == [reference_base_spans(text or "") for text in texts]
    assert {span.kind for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    ("string", "name"),
    [
        ("24", "decimal"),
        ("0F", "hex"),
        ("word", "letters"),
        ("MZX7", "base32"),
        ("Word", "base62"),
        ("a+Z", "base64"),
    ],
)
def test_infers_smallest_matching_encoding(string, name):
    assert infer_encoding(string).name == name


def test_each_randomness_test_detects_a_different_pattern():
    hex_alphabet = "0123456789abcdef"
    ascending = sorted([*range(16)] * 4)
    assert randomness.uniformity_p_value("0f0ff00f" * 8, hex_alphabet) < 1e-6
    assert randomness.uniformity_p_value(sorted(hex_alphabet * 4), hex_alphabet) == 1
    assert randomness.serial_correlation_p_value(ascending, 16) < 1e-6
    assert randomness.runs_p_value([7, 8] * 32, 16) < 1e-6


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
@pytest.mark.parametrize("length", [20, 64])
def test_p_values_of_random_strings_are_approximately_calibrated(encoding, length):
    keys = random_strings(encoding.alphabet, length, 1_000)
    assert (
        10 < sum(combined_p_value(key, encoding.alphabet) < 0.05 for key in keys) < 75
    )


def test_detects_random_keys_and_ignores_non_secrets(spark):
    key_formats = [
        (encoding.alphabet, length) for encoding in ENCODINGS for length in (24, 40, 64)
    ]
    keys = [
        key for key_format in key_formats for key in random_strings(*key_format, 20)
    ]
    long_words = [re.sub(r"\W", "", prose(seed, 6)) for seed in range(500)]
    detected_spans = scan_texts(
        spark, [f"né {string}." for string in keys + NON_SECRET_STRINGS + long_words]
    )

    true_positives = sum(
        ("random", 3, 3 + len(key)) in spans for key, spans in zip(keys, detected_spans)
    )
    assert true_positives / len(keys) > 0.98
    assert not any(detected_spans[len(keys) :])


def test_detects_short_single_case_and_uuid_keys_but_not_long_words_or_card_numbers(
    spark,
):
    rng = random.Random(0)
    key_groups = [
        random_strings(ascii_uppercase + "234567", 16, 300),
        random_strings(ascii_lowercase, 32, 300),
        random_strings(ascii_uppercase, 32, 300),
        [str(uuid.UUID(int=rng.getrandbits(128), version=4)) for _ in range(300)],
    ]
    non_secrets = [re.sub(r"\W", "", prose(seed, 3 + seed % 5)) for seed in range(500)]
    non_secrets += [word.upper() for word in non_secrets] + random_strings(
        digits, 16, 100
    )
    non_secrets += [
        "-".join(random_strings(digits, 4, 4)),
        "pneumonoultramicroscopicsilicovolcano",
    ]
    *detected_spans, false_positives = scan_texts(
        spark, [" ".join(strings) for strings in (*key_groups, non_secrets)]
    )

    for keys, spans in zip(key_groups, detected_spans):
        assert sum(end - start == len(keys[0]) for _, start, end in spans) > 0.93 * len(
            keys
        )
    assert false_positives == []


def test_combined_p_value_matches_reference_formulas():
    def two_sided_p_value(z: float) -> float:
        return 2 * NormalDist().cdf(-abs(z))

    def chi_squared_sf_9_dof(value: float) -> float:
        midpoints = [value * (n + 0.5) / 2_000 for n in range(2_000)]
        density_sum = sum(x**3.5 * math.exp(-x / 2) for x in midpoints) / (
            2**4.5 * math.gamma(4.5)
        )
        return 1 - density_sum * value / 2_000

    for key in random_strings(digits, 40, 50) + random_strings("0011223456789", 40, 50):
        values = list(map(int, key))
        statistic = sum((values.count(digit) - 4) ** 2 / 4 for digit in range(10))
        num_low = sum(v < 5 for v in values)
        num_runs = len(list(groupby(v < 5 for v in values)))
        mean = 1 + 2 * num_low * (40 - num_low) / 40
        products = [
            (first - 4.5) * (second - 4.5) for first, second in pairwise(values)
        ]
        p_values = [
            chi_squared_sf_9_dof(statistic),
            two_sided_p_value(
                max(abs(num_runs - mean) - 0.5, 0)
                / math.sqrt((mean - 1) * (mean - 2) / 39)
            ),
            two_sided_p_value(sum(products) / math.hypot(*products)),
            1,
        ]
        expected = min(4 * p / rank for rank, p in enumerate(sorted(p_values), 1))
        assert combined_p_value(key, digits) == pytest.approx(expected, abs=1e-5)


def test_cutoffs_match_benjamini_hochberg_procedure(spark):
    strings = random_strings(digits, 24, 300) + random_strings(
        "00000111" + digits, 25, 300
    )
    p_values = [combined_p_value(string, digits) for string in strings]

    def get_rejected_indices(fdr: float) -> set[int]:
        cutoff = max(
            p for rank, p in enumerate(sorted(p_values), 1) if p <= fdr * rank / 600
        )
        return {i for i, p in enumerate(p_values) if p <= cutoff}

    kinds_per_text = (
        {span.kind for span in spans} for spans in scan_texts(spark, strings)
    )
    rejected = {i for i, kinds in enumerate(kinds_per_text) if "random" not in kinds}
    # Allow for discretization: p-values are binned in steps of 1/8 on a log2 scale.
    assert (
        get_rejected_indices(0.04 / 2**0.25) <= rejected <= get_rejected_indices(0.04)
    )
    assert 30 < len(rejected) < 300


def test_key_span_excludes_surrounding_path(spark):
    [key] = random_strings(ENCODINGS[6].alphabet, 32, 1)
    path = (
        "/services/incoming-hooks/notifications/channel_settings/destinations/latest/"
    )
    assert scan_texts(spark, [path + key]) == [[("random", len(path), len(path + key))]]


def test_cutoffs_tighten_for_non_random_candidates_but_not_duplicate_keys(spark):
    keys = random_strings(ENCODINGS[1].alphabet, 24, 200)
    counters = [f"{number:023}f" for number in range(2_000)]
    baseline_cutoff, cutoff_with_duplicates, cutoff_with_counters = (
        calibrate_scanner(documents(spark, texts)).cutoffs["hex", 0]
        for texts in (keys, keys * 3, keys + counters)
    )
    assert cutoff_with_counters < baseline_cutoff == cutoff_with_duplicates


def test_redacts_overlapping_spans_and_preserves_other_text(spark):
    [key] = random_strings(ENCODINGS[1].alphabet, 40, 1)
    docs = documents(
        spark, [f"é token: {key}, AKIA{'Q' * 16} end", "clean text", "", None]
    )
    redacted_df = redact_secrets(docs, calibrate_scanner(docs))
    assert collect_in_id_order(redacted_df, "text") == [
        "é [REDACTED], [REDACTED] end",
        "clean text",
        "",
        None,
    ]
    assert collect_in_id_order(redacted_df, "n_chars") == [28, 10, 0, None]


def test_span_digests_match_reference_on_generated_tables(spark, data_dirs):
    texts = dict(run_sql("SELECT doc_id, text FROM documents", data_dirs["large"]))
    rows = queries.secret_spans(spark, data_dirs["large"]).collect()
    for row in rows:
        base_spans = [
            ":".join(map(str, span)) for span in reference_base_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(",")) and bool(row.spans) == bool(
            base_spans
        )
    assert len(rows) == len(texts) and any("random" in row.spans for row in rows)
