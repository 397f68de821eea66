"""Secret detection and redaction, using known patterns and randomness tests on long strings.

A corpus contains millions of long strings, so any fixed significance level would misclassify some
of them. The first pass therefore tests every distinct candidate and sets a cutoff per encoding and
length band with the Benjamini-Hochberg procedure. Candidates with a p-value below their cutoff are
dismissed as non-random, and the false discovery rate (FDR) bounds the expected fraction of those
that are actually random. The second pass reports the remaining candidates.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import char_length, coalesce, inline

from mailframe.llm.batches import map_texts
from mailframe.llm.randomness import combined_p_value, infer_encoding, strip_separators

# On shorter strings the tests lack the power to distinguish a key from a name or a code.
MIN_RANDOM_LENGTH = 16
REDACTED = "[REDACTED]"

# Regex-based secret kinds: (pattern, capture group to check, minimum length of that group).
BASE_KINDS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+))",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"

# Match a run of characters from any encoding, then the base64, URL-safe base64 and alphanumeric
# runs within it, so that a key is also tested separately from any surrounding path or prefix.
_ANY_RUN, *_ENCODED_RUNS = (
    rf"([A-Za-z0-9{extra_chars}]{{{MIN_RANDOM_LENGTH},}})={{0,2}}"
    for extra_chars in ("+/_-", "+/", "_-", "")
)
# Length bands are logarithmic: the length doubles every two bands.
_BAND_ZERO_LENGTH = 20
# P-values are binned on a log2 scale in steps of 1/8 bit, down to 2**-64.
_STEPS_PER_BIT, _LAST_STEP = 8, 512

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_TEST_RESULTS_TYPE = pa.list_(
    pa.struct(
        {
            "digest": pa.int64(),
            "encoding": pa.string(),
            "band": pa.int32(),
            "step": pa.int32(),
        }
    )
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretScanner:
    """A calibrated scanner. `cutoffs` maps (encoding, band) to the first dismissed p-value step."""

    cutoffs: Mapping[tuple[str, int], int]
    false_dismissals: float

    def spans(self, text: Column | str = "text") -> Column:
        """Return an array of (`kind`, `start`, `end`) spans, ordered by start and kind.

        Offsets are in code points and `end` is exclusive. Spans of the same kind never overlap,
        but spans of different kinds may. A null text has no spans.
        """
        return map_texts(
            lambda texts: pa.array(self._spans(texts), _SPANS_TYPE), _SPANS_TYPE, text
        )

    def redacted(self, text: Column | str = "text") -> Column:
        """Replace each contiguous group of spans with `[REDACTED]`. Nulls are preserved."""
        return coalesce(map_texts(self._redact, pa.string(), text), text)

    def _spans(self, texts: pa.StringArray) -> list[list[Span]]:
        spans_by_row = [[] for _ in range(len(texts))]
        for kind, (pattern, group, min_length) in BASE_KINDS.items():
            for row, match in _find_matches(texts, pattern):
                if len(match[group]) >= min_length:
                    spans_by_row[row].append((kind, *match.span()))
        for row, (start, end), (_, encoding, band, step) in _score_candidates(texts):
            default_cutoff = _p_value_to_step(
                _fdr_for_band(self.false_dismissals, band)
            )
            if step < self.cutoffs.get((encoding, band), default_cutoff):
                _add_random_span(spans_by_row[row], start, end)
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    def _redact(self, texts: pa.StringArray) -> pa.StringArray:
        """Redact a batch. Texts without secrets yield null to avoid copying them to the JVM."""
        text_spans = zip(texts, self._spans(texts))
        redacted = [
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in text_spans
        ]
        return pa.array(redacted, pa.string())


def calibrate_scanner(docs: DataFrame, base_fdr: float = 0.04) -> SecretScanner:
    """Calibrate the cutoffs on the deduplicated candidate strings from all texts.

    `base_fdr` is the false discovery rate for candidates of up to 28 characters. It halves with
    each further band, because the tests have more power on longer strings. Only a fixed-size
    histogram is collected to the driver. Bands missing from the corpus fall back to using their
    rate directly as the significance level.
    """
    candidates_df = docs.select(
        inline(map_texts(_describe_candidates, _TEST_RESULTS_TYPE, "text"))
    ).distinct()
    histograms = defaultdict(dict)
    for encoding, band, step, count in (
        candidates_df.groupBy("encoding", "band", "step").count().collect()
    ):
        histograms[encoding, band][step] = count
    cutoffs = {
        (encoding, band): _benjamini_hochberg(counts, _fdr_for_band(base_fdr, band))
        for (encoding, band), counts in histograms.items()
    }
    return SecretScanner(cutoffs, base_fdr)


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add a `secrets` column with the spans found in the full text. Does not shuffle."""
    return docs.withColumn("secrets", scanner.spans())


def redact_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Redact secrets in `text` and update `n_chars` if present. No rows are dropped."""
    redacted_df = docs.withColumn("text", scanner.redacted())
    if "n_chars" not in docs.columns:
        return redacted_df
    length = char_length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(length, "n_chars"))


def _benjamini_hochberg(counts: Mapping[int, int], fdr: float) -> int:
    """Return the cutoff step for the largest rank k, of m p-values, with p <= fdr * k / m."""
    steps = sorted(counts, reverse=True)
    total = sum(counts.values())
    ranks = accumulate(counts[step] for step in steps)
    significant_ranks = (
        rank
        for step, rank in zip(steps, ranks)
        if _step_to_p_value(step) <= fdr * rank / total
    )
    return _p_value_to_step(fdr * max(significant_ranks, default=1) / total)


def _find_matches(
    texts: pa.StringArray, pattern: str
) -> Iterator[tuple[int, re.Match]]:
    """Yield (row, match) pairs. Arrow prefilters the texts so the slower `re` scans only a few."""
    regex = re.compile(pattern, re.ASCII)
    for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
        for match in regex.finditer(texts[row].as_py()):
            yield row, match


def _score_candidates(
    texts: pa.StringArray,
) -> Iterator[tuple[int, tuple[int, int], tuple]]:
    """Yield each candidate's row, span and test result, ordered by row and start offset.

    Results identify a candidate by its hash, so that no secret is written to shuffle files.
    """
    patterns = list(map(re.compile, _ENCODED_RUNS))
    for row, run in _find_matches(texts, _ANY_RUN):
        matches = (
            match
            for regex in patterns
            for match in regex.finditer(run.string, *run.span())
        )
        for span, candidate in sorted({(match.span(), match[1]) for match in matches}):
            encoding = infer_encoding(candidate := strip_separators(candidate))
            if encoding and len(candidate) >= max(
                encoding.min_length, MIN_RANDOM_LENGTH
            ):
                band = math.floor(2 * math.log2(len(candidate) / _BAND_ZERO_LENGTH))
                p_value = max(
                    combined_p_value(candidate, encoding.alphabet),
                    _step_to_p_value(_LAST_STEP),
                )
                step = int(-_STEPS_PER_BIT * math.log2(p_value))
                yield row, span, (
                    xxhash.xxh3_64_intdigest(candidate) >> 1,
                    encoding.name,
                    band,
                    step,
                )


def _describe_candidates(texts: pa.StringArray) -> pa.ListArray:
    results_by_row = [set() for _ in range(len(texts))]
    for row, _, result in _score_candidates(texts):
        results_by_row[row].add(result)
    return pa.array(map(list, results_by_row), _TEST_RESULTS_TYPE)


def _add_random_span(spans: list[Span], start: int, end: int) -> None:
    """Append a `random` span, merging it with the previous `random` span if they overlap."""
    if spans and spans[-1][0] == RANDOM_KIND and spans[-1][2] > start:
        _, start, prev_end = spans.pop()
        end = max(end, prev_end)
    spans.append((RANDOM_KIND, start, end))


def _fdr_for_band(base_fdr: float, band: int) -> float:
    return base_fdr / 2 ** min(max(band, 0), 6)


def _step_to_p_value(step: int) -> float:
    """Return the largest p-value in a step."""
    return 2 ** (-step / _STEPS_PER_BIT)


def _p_value_to_step(alpha: float) -> int:
    """Return the first step whose p-values are all at most `alpha`."""
    return math.ceil(-_STEPS_PER_BIT * math.log2(alpha))


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not parts:
            parts += text[cursor:start], REDACTED
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
