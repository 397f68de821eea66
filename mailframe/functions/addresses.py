"""Parse email addresses from To, From and CC headers.

A matcher parses a header into an array of (email_address, name) structs in order of appearance,
with '' for a missing name. Case and duplicates are preserved.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    instr,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    split_part,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from mailframe.functions.text import ASCII_SPACE

Matcher = Callable[[Column | str], Column]

# The pattern that defines the rows of the address table. Groups: name, address, host.
SPACED_ADDRESS = r"""["']{0,2}([a-zA-Z0-9][a-zA-Z0-9@., ]*)?["']{0,2}\s+<?([a-zA-Z0-9_.+-]+@([a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+))>?(,\s\r\n)*"""

# A more permissive pattern. Groups: quoted name, unquoted name, address.
ANY_ADDRESS = (
    r'(?:"([^"]{0,200})"\s*<|([^",<>;:]{0,200})<)?'
    r"([A-Za-z0-9_][A-Za-z0-9_.+'=%-]{0,200}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){1,20})"
)

# Linear-time equivalent of SPACED_ADDRESS. A name never needs to end before two spaces, since it
# can consume the first, and backtracking into whitespace is never needed.
_LINEAR_SPACED_ADDRESS = SPACED_ADDRESS.replace(" ]*)", " ]*(?!  ))").replace(
    r"\s+", r"\s++"
)

# If the pattern fails at the start of a run of name characters or whitespace, it fails throughout
# the run. Skipping the run prevents a long malicious header from stalling its task (ReDoS).
_SKIPPABLE_RUN = r"""[a-zA-Z0-9][a-zA-Z0-9@., ]*+|\s++|[^a-zA-Z0-9\s"']++|["']"""


def spaced_addresses(header: Column | str) -> Column:
    """Extract addresses after whitespace, as in 'Ann <a@x.example>'. Misses a lone bare address."""
    # A single pass rewrites each match as 'name<address>' and everything between matches as '<>'.
    delimited = regexp_replace(
        header, f"(?U){_LINEAR_SPACED_ADDRESS}|{_SKIPPABLE_RUN}", "$1<$2>"
    )
    return transform(
        F.filter(split(delimited, ">"), lambda match: octet_length(match) > 1),
        lambda match: struct(
            substring_index(match, "<", -1).alias("email_address"),
            substring_index(match, "<", 1).alias("name"),
        ),
    )


def all_addresses(header: Column | str) -> Column:
    """Extract all addresses with a dotted host, including bare ones, with full display names."""
    return transform(regexp_extract_all(header, lit(ANY_ADDRESS), 0), _split_match)


def all_addresses_lowered(header: Column | str) -> Column:
    """Like `all_addresses`, but lowercase the addresses. Display names are unchanged."""
    return transform(
        all_addresses(header),
        lambda match: match.withField("email_address", lower(match["email_address"])),
    )


def _split_match(match: Column) -> Column:
    """Split a match into address and name by delimiter, which is cheaper than a regex per group."""
    name = (
        when(match.startswith('"'), split_part(match, lit('"'), lit(2)))
        .when(match.contains("<"), substring_index(match, "<", 1))
        .otherwise("")
    )
    return struct(
        substring_index(match, "<", -1).alias("email_address"),
        btrim(name, lit(ASCII_SPACE)).alias("name"),
    )


def extract_host(address: Column | str) -> Column:
    """Return the text after the first '@', or the whole address if there is no '@'."""
    return substr(address, instr(address, "@") + 1)


def is_sender() -> Column:
    return col("source_field") == "from"


def is_recipient() -> Column:
    return col("source_field").isin("to", "cc")
