"""Statistical tests of whether a string was drawn uniformly at random from its alphabet.

Each test returns a p-value: the probability that a random string would deviate at least as much.
Keys and tokens pass every test, while words, identifiers, paths and placeholders fail at least one.
"""

import math
import re
from collections import Counter
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import fmean, pstdev
from string import ascii_lowercase, ascii_uppercase, digits

from mailframe.llm.distributions import chi_squared_tail, normal_two_sided_p_value

# The half of the Latin alphabet that accounts for over 80% of European-language text.
_COMMON_LETTERS = "etaoinshrdlcu"
_VOWELS, _RARE_LETTERS = "aeiou", "jqxz"
_LETTER_SCORES = [
    (letter in _COMMON_LETTERS) + (letter in _VOWELS) - 2 * (letter in _RARE_LETTERS)
    for letter in ascii_lowercase
]
# How strongly each letter indicates a word, standardised to mean 0 and variance 1 over a-z.
_LETTER_Z_SCORES = {
    c: (n - fmean(_LETTER_SCORES)) / pstdev(_LETTER_SCORES)
    for c, n in zip(ascii_lowercase, _LETTER_SCORES)
}

# Translation tables keep memory usage close to the input size, even for very large strings.
_RANKS = bytes(range(128))
_CHAR_CLASSES = {
    ord(char): char.isupper()
    + 2 * char.islower()
    + 4 * (char.lower() in _COMMON_LETTERS)
    for char in _RANKS.decode()
}

# Hyphen-separated groups of hex digits, as in a UUID.
_GROUPED_HEX = re.compile(r"[0-9A-Fa-f]{4,}+(?:-[0-9A-Fa-f]{4,}+)++")


@dataclass(frozen=True)
class Encoding:
    """A text encoding and its alphabet.

    `needs_digit` marks alphabets that would otherwise match every single-case word. Below
    `min_length`, random strings are indistinguishable from card numbers or long words.
    """

    name: str
    alphabet: str
    needs_digit: bool = False
    min_length: int = 0


# Common binary-to-text encodings, plus alphabets for letter-only tokens.
ENCODINGS = (
    Encoding("decimal", digits, min_length=20),
    Encoding("hex", digits + "abcdef"),
    Encoding("hex", digits + "ABCDEF"),
    Encoding("base32", ascii_uppercase + "234567", needs_digit=True),
    Encoding("base36", digits + ascii_lowercase, needs_digit=True),
    Encoding("base36", digits + ascii_uppercase, needs_digit=True),
    Encoding("base62", ascii_uppercase + ascii_lowercase + digits),
    Encoding("base64", ascii_uppercase + ascii_lowercase + digits + "+/"),
    Encoding("base64", ascii_uppercase + ascii_lowercase + digits + "-_"),
    Encoding("letters", ascii_lowercase, min_length=24),
    Encoding("letters", ascii_uppercase, min_length=24),
)
_ENCODINGS_BY_ALPHABET_SIZE = sorted(
    ENCODINGS, key=lambda encoding: len(encoding.alphabet)
)


def strip_separators(string: str) -> str:
    """Remove the hyphens from grouped hex such as a UUID. Other strings are returned unchanged."""
    return string.replace("-", "") if _GROUPED_HEX.fullmatch(string) else string


def infer_encoding(string: str) -> Encoding | None:
    """Return the matching encoding with the smallest alphabet, or None if there is no match."""
    chars = set(string)
    for encoding in _ENCODINGS_BY_ALPHABET_SIZE:
        lacks_digit = encoding.needs_digit and chars.isdisjoint(digits)
        if not lacks_digit and chars.issubset(encoding.alphabet):
            return encoding
    return None


def combined_p_value(string: str, alphabet: str) -> float:
    """Combine all tests' p-values with the Simes method, which allows for correlated tests."""
    ranks = string.encode().translate(
        bytes.maketrans(alphabet.encode(), _RANKS[: len(alphabet)])
    )
    p_values = [
        uniformity_p_value(string, alphabet),
        uniformity_p_value(
            string.translate(_CHAR_CLASSES), alphabet.translate(_CHAR_CLASSES)
        ),
        runs_p_value(ranks, len(alphabet)),
        serial_correlation_p_value(ranks, len(alphabet)),
    ]
    if alphabet.isalpha():
        p_values.append(pronounceability_p_value(string.lower()))
    return min(p * len(p_values) / i for i, p in enumerate(sorted(p_values), 1))


def uniformity_p_value(
    categories: Sequence[Hashable], alphabet_categories: Sequence[Hashable]
) -> float:
    """Run Pearson's chi-squared test of category counts against their proportions in the alphabet.

    It is applied to both individual characters and character classes. The classes preserve
    statistical power for strings that are shorter than their alphabet.
    """
    observed = Counter(categories)
    sizes = Counter(alphabet_categories)
    expected_per_char = len(categories) / len(alphabet_categories)
    statistic = sum(
        count**2 / (sizes[key] * expected_per_char) for key, count in observed.items()
    )
    return (
        chi_squared_tail(statistic - len(categories), len(sizes) - 1)
        if len(sizes) > 1
        else 1.0
    )


def runs_p_value(ranks: Sequence[int], alphabet_size: int) -> float:
    """Run the Wald-Wolfowitz runs test, splitting the alphabet into lower and upper halves."""
    is_low = bytes(rank < alphabet_size // 2 for rank in ranks)
    if len(set(is_low)) == 1:
        return min(1.0, 2 * 0.5 ** len(ranks))
    excess, stddev = _excess_runs(is_low)
    return normal_two_sided_p_value(max(0, abs(excess) - 0.5) / stddev)


def pronounceability_p_value(letters: str) -> float:
    """Run a one-sided test for word-like text: many vowels, in short runs, and few rare letters."""
    letter_z_score = sum(map(_LETTER_Z_SCORES.get, letters)) / math.sqrt(len(letters))
    excess, stddev = _excess_runs([letter in _VOWELS for letter in letters])
    return math.erfc((0.8 * letter_z_score + 0.6 * excess / stddev) / math.sqrt(2)) / 2


def serial_correlation_p_value(ranks: Sequence[int], alphabet_size: int) -> float:
    """Test for lag-1 serial correlation in the characters' alphabet positions."""
    midpoint = (alphabet_size - 1) / 2
    products = [
        ((a - midpoint) * (b - midpoint), n)
        for (a, b), n in Counter(pairwise(ranks)).items()
    ]
    stddev = math.sqrt(sum(count * product**2 for product, count in products))
    return normal_two_sided_p_value(
        sum(count * product for product, count in products) / (stddev or 1)
    )


def _excess_runs(flags: Sequence[bool]) -> tuple[float, float]:
    """Return the run count minus that expected in random order, and its standard deviation."""
    n = len(flags)
    mixed_pairs = 2 * sum(flags) * (len(flags) - sum(flags))
    if mixed_pairs <= n:
        return 0.0, 1.0
    transitions = sum(first != second for first, second in pairwise(flags))
    return (
        transitions - mixed_pairs / n,
        math.sqrt(mixed_pairs * (mixed_pairs - n) / (n - 1)) / n,
    )
