"""Identity resolution: group email addresses that belong to the same person.

Addresses that differ only in case or in a '+tag' are treated as one mailbox. Names can be shared
or spoofed, so two mailboxes match only if they have the same most frequent full name and either:

* they have the same local part and parent domain, for example on two subdomains, or
* both local parts contain a prefix of a name token, and one account corresponds with both.

The second rule excludes role mailboxes such as support@, and names so common that the account
could easily have two different contacts with that name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    btrim,
    coalesce,
    col,
    concat,
    count,
    exists,
    left,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    substring_index,
)

from mailframe.algorithms.components import connected_components, build_star_edges
from mailframe.algorithms.joins import join_lookup
from mailframe.functions.charsets import decode_header
from mailframe.functions.columns import most_frequent
from mailframe.functions.text import lowercase_column
from mailframe.sources.scratch import materialize

# Local parts of role-based addresses, with punctuation removed.
ROLE_MAILBOXES = (
    """abuse accounts admin alerts billing careers contact customercare customerservice
customersupport donotreply hello help helpdesk hostmaster hr info jobs mailerdaemon marketing news
newsletter noreply notifications office orders postmaster press recruiting recruitment sales
security service support talent team webmaster""".split()
)

# The last two labels of a host, or three under a public suffix such as co.uk.
_PARENT_DOMAIN = r"[@.]([^@.]++\.(?:(?:ac|com?|edu|gov|net|org)\.[a-z]{2}|[^@.]++))\z"

_MIN_DISTINCTIVE_LETTERS = 3
# Same-name mailboxes beyond this limit are assumed to belong to other people.
_MAX_ALIASES = 8
_MAX_NAME_COLLISION_PROBABILITY = 0.05


def resolve_identities(addresses: DataFrame) -> DataFrame:
    """Return one row per lowercased address with its resolved identity.

    `person_id` is the person's minimum address and `person_name` their most frequent display name.
    `num_addresses` is the address count per person, and `num_mentions` the row count per address.
    """
    address_counts = materialize(
        addresses.groupBy("account", lowercase_column("email_address"), "name")
        .count()
        .withColumn("name", btrim(decode_header(col("name")), lit(" \t'\"")))
        .withColumn(
            "untagged", regexp_replace("email_address", r"\A([^+@]+)\+[^@]*", "$1")
        )
    )
    components = connected_components(
        build_star_edges(
            materialize(_match_evidence(address_counts)),
            "untagged",
            ["full_name", "clue"],
        )
    )
    resolved = materialize(
        address_counts.groupBy("untagged", "email_address", "name")
        .agg(F.sum("count").alias("count"))
        .join(components, col("untagged") == col("node"), "left")
        .withColumn("person", coalesce("component", "untagged"))
        .select("person", "email_address", "name", "count")
    )

    aliases = resolved.groupBy("person", "email_address").agg(
        F.sum("count").alias("num_mentions")
    )
    display_names = (
        resolved.filter((col("name") != "") & ~col("name").contains("@"))
        .groupBy("person", col("name").alias("person_name"))
        .agg(F.sum("count").alias("count"))
        .groupBy("person")
        .agg(most_frequent("person_name"))
    )
    identities = (
        aliases.groupBy("person")
        .agg(
            F.min("email_address").alias("person_id"), count("*").alias("num_addresses")
        )
        .join(display_names, "person", "left")
    )
    return join_lookup(aliases, identities, ["person"]).select(
        "email_address", "person_id", "person_name", "num_addresses", "num_mentions"
    )


def _match_evidence(address_counts: DataFrame) -> DataFrame:
    """Build match keys from each mailbox's most frequent full name and supporting evidence."""
    mailboxes = materialize(
        address_counts.filter(~col("name").contains("@"))
        .withColumn("full_name", _normalized_name_tokens("name"))
        .filter(size("full_name") > 1)
        .groupBy("untagged", "full_name")
        .agg(F.sum("count").alias("count"))
        .groupBy("untagged")
        .agg(most_frequent("full_name"))
    )
    local_part = substring_index("untagged", "@", 1)
    domain = nullif(regexp_extract("untagged", _PARENT_DOMAIN, 1), lit(""))
    domain_evidence = mailboxes.withColumn("clue", concat(local_part, lit("@"), domain))

    matches_name = exists(
        "full_name",
        lambda token: local_part.contains(left(token, lit(_MIN_DISTINCTIVE_LETTERS))),
    )
    is_role = regexp_replace(local_part, r"[\W_\d]", "").isin(ROLE_MAILBOXES)
    name_counts = mailboxes.groupBy("full_name").agg(count("*").alias("bearers"))
    candidates = join_lookup(
        mailboxes.filter(matches_name & ~is_role), name_counts, ["full_name"]
    )
    return domain_evidence.unionByName(
        _shared_account_evidence(candidates, address_counts)
    )


def _shared_account_evidence(
    candidates: DataFrame, address_counts: DataFrame
) -> DataFrame:
    """Build account-based match keys where a name collision is unlikely.

    Collision probability grows with the name's frequency and the account's number of contacts.
    """
    contacts = materialize(address_counts.select("account", "untagged").distinct())
    total_contacts = contacts.select("untagged").distinct().count() or 1
    contact_share = contacts.groupBy("account").agg(
        (count("*") / total_contacts).alias("reach")
    )
    return (
        join_lookup(contacts.join(candidates, "untagged"), contact_share, ["account"])
        .filter(
            (col("bearers") - _MAX_ALIASES) * col("reach")
            <= _MAX_NAME_COLLISION_PROBABILITY
        )
        .select(
            "untagged", "full_name", concat(lit("account "), "account").alias("clue")
        )
    )


def _normalized_name_tokens(name_col: str) -> Column:
    """Return sorted, lowercased tokens without initials, so 'Lee, Ann' matches 'Ann B. Lee'."""
    return array_sort(regexp_extract_all(lower(name_col), lit(r"[\p{L}\p{N}]{2,}+"), 0))
