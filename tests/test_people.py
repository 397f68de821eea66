import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from mailframe.operators.identities import resolve_identities
from mailframe.plans import curating, people
from mailframe.schemas import ACCOUNTS, ADDRESSES, DOWNLOADS, HOSTS, MENTIONS, MESSAGES
from tests.support import plain_graphs, plain_mail
from tests.support.plain_mail import stored_key
from tests.support.rows import address, to_multiset, create_df, load


@pytest.fixture
def links(data_dir) -> Counter:
    participants = defaultdict(lambda: (set(), set()))
    for row in load(data_dir, ADDRESSES):
        participants[stored_key(row)][row["source_field"] != "from"].add(
            row["email_address"].lower()
        )
    return Counter(
        (src, dst)
        for endpoints in participants.values()
        for src, dst in product(*endpoints)
        if src != dst
    )


def test_groups_are_connected_components_of_reciprocal_edges(spark, data_dir, links):
    components = plain_graphs.components(edge for edge in links if edge[::-1] in links)
    expected = [
        (member, min(component), len(component))
        for member, component in components.items()
    ]
    assert expected
    assert to_multiset(people.correspondent_groups(spark, data_dir)) == to_multiset(
        expected
    )


def test_pagerank_is_within_one_percent_of_reference(spark, data_dir, links):
    scores = dict(people.correspondent_rank(spark, data_dir).collect())
    assert scores == pytest.approx(plain_graphs.pagerank(links), rel=0.01)


def test_hops_are_shortest_paths_from_any_owner(spark, data_dir, links):
    all_emails = {row["email_address"].lower() for row in load(data_dir, ADDRESSES)}
    distances = defaultdict(list)
    for owner in {row["username"].lower() for row in load(data_dir, ACCOUNTS)}:
        for vertex, (_, hops) in plain_graphs.spread(
            links, {owner: owner}, min
        ).items():
            distances[vertex].append((hops, owner))
    expected = [
        (email, *min(distances[email], default=(None, None))) for email in all_emails
    ]
    assert to_multiset(people.trusted_contact_hops(spark, data_dir)) == to_multiset(
        expected
    )


def test_labels_propagate_through_relays_by_majority_vote(spark, data_dir):
    categories = {row["host_name"]: row["category"] for row in load(data_dir, HOSTS)}
    relays = {
        stored_key(row): ("relay", match[1].lower())
        for row in load(data_dir, MESSAGES)
        if (match := re.match(r"(?ai)from\s+(\S+)", row["received"] or ""))
    }
    edges = {
        (row["host_name"], relays[stored_key(row)])
        for row in load(data_dir, ADDRESSES)
        if row["source_field"] == "from" and row["host_name"] in categories
        if stored_key(row) in relays
    }
    seeds = {
        name: label for name, label in categories.items() if label not in (None, "??")
    }
    propagated = plain_graphs.spread(
        edges | {edge[::-1] for edge in edges},
        seeds,
        lambda votes: max(sorted(votes), key=votes.count),
    )
    expected = [
        (name, *propagated.get(name, (None, None)))
        for name in categories.keys() - seeds
    ]
    assert to_multiset(curating.host_label_spread(spark, data_dir)) == to_multiset(
        expected
    )


def test_threads_are_connected_components_of_shared_message_ids(spark, data_dir):
    messages = plain_mail.first_downloads(load(data_dir, DOWNLOADS))
    components = plain_graphs.components(
        (row["fetch_id"], (row["account"], message_id))
        for row in messages
        for name in ("Message-ID", "In-Reply-To", "References")
        for message_id in re.findall(
            "<([^<>]+)>", plain_mail.get_header(row["raw"], name) or ""
        )
    )
    expected = []
    for row in messages:
        component = components.get(row["fetch_id"], {row["fetch_id"]})
        thread = [member for member in component if isinstance(member, int)]
        expected.append((*stored_key(row), min(thread), len(thread)))
    assert to_multiset(people.thread_reconstruction(spark, data_dir)) == to_multiset(
        expected
    )


def test_identity_merge_requires_more_than_a_name_match(spark):
    # Synthetic contacts; the last three rows simulate a spoofed name and shared role names.
    mentions = [
        ("ann.lee@old.example", "Ann Lee", "bob"),
        ("Ann.Lee@Old.example", "Ann Lee", "bob"),
        ("ann.lee+lists@old.example", None, "bob"),
        ("ann.lee@eu.old.example", "=?utf-8?q?Lee,_Ann?=", "cy"),
        ("alee@work.example", "ann lee", "cy"),
        ("lee7@far.example", "Ann Lee", "dee"),
        ("xq1@spam.example", "Ann Lee", "bob"),
        ("support@a.example", "Support", "bob"),
        ("support@b.example", "Support", "bob"),
    ]
    rows = [
        address(1, "from", email, name=name, account=owner)
        for email, name, owner in mentions
    ]
    assert to_multiset(
        resolve_identities(create_df(spark, ADDRESSES, rows))
    ) == to_multiset(
        [
            ("ann.lee@old.example", "alee@work.example", "Ann Lee", 4, 2),
            ("ann.lee+lists@old.example", "alee@work.example", "Ann Lee", 4, 1),
            ("ann.lee@eu.old.example", "alee@work.example", "Ann Lee", 4, 1),
            ("alee@work.example", "alee@work.example", "Ann Lee", 4, 1),
            ("lee7@far.example", "lee7@far.example", "Ann Lee", 1, 1),
            ("xq1@spam.example", "xq1@spam.example", "Ann Lee", 1, 1),
            ("support@a.example", "support@a.example", "Support", 1, 1),
            ("support@b.example", "support@b.example", "Support", 1, 1),
        ]
    )


def test_unrelated_contacts_with_same_name_and_local_part_are_not_merged(spark):
    mentions = [
        ("support@bank.example", "Customer Support", "ann"),
        ("support@shoes.example", "Customer Support", "ann"),
        ("no-reply@x.co.uk", "No Reply", "ann"),
        ("no-reply@y.co.uk", "No Reply", "ann"),
        ("john@a.example", "John Smith", "ann"),
        ("john@b.example", "John Smith", "bob"),
        ("support@eu.bank.example", "Customer Support", "bob"),
    ]
    rows = [
        address(1, "from", email, name=name, account=owner)
        for email, name, owner in mentions
    ]
    merged = resolve_identities(create_df(spark, ADDRESSES, rows)).filter(
        "email_address != person_id"
    )
    assert [row[:2] for row in merged.collect()] == [(mentions[-1][0], mentions[0][0])]


def test_identity_precision_and_recall_with_shared_names_and_role_addresses(spark):
    # Synthetic contacts: a third share one common name, and all role addresses share a display name.
    rng, ground_truth, rows = random.Random(1), {}, []
    for person in range(300):
        first, last = (
            ("john", "smith") if person % 3 == 0 else (f"fi{person}", f"la{person}")
        )
        owners = [f"owner{rng.randrange(40)}" for _ in range(3)]
        aliases = [
            f"{first}.{last}@{subdomain}firm{person}.example"
            for subdomain in ("", "eu.")
        ]
        aliases += [f"{last}{person}@webmail.example"] * (person % 3 != 0)
        aliases += [f"j{last}@home{person}.example"] * (person % 15 == 0)
        ground_truth |= dict.fromkeys(aliases, person) | {
            f"jobs@firm{person}.example": -1 - person
        }
        names = dict.fromkeys(aliases, f"{first} {last}") | {
            f"jobs@firm{person}.example": "Jobs Team"
        }
        for email_address, name in names.items():
            for owner in rng.sample(owners, 2):
                rows.append(
                    {"account": owner, "email_address": email_address, "name": name}
                )
    resolved = resolve_identities(create_df(spark, MENTIONS, rows)).select(
        "email_address", "person_id"
    )

    predicted_pairs, true_pairs = (
        {
            (a, b)
            for a, b in combinations(sorted(person_ids), 2)
            if person_ids[a] == person_ids[b]
        }
        for person_ids in (dict(resolved.collect()), ground_truth)
    )
    assert len(predicted_pairs & true_pairs) / len(predicted_pairs) > 0.99
    assert len(predicted_pairs & true_pairs) / len(true_pairs) > 0.9


def test_every_address_belongs_to_exactly_one_identity(spark, data_dir):
    rows = people.contact_identity_resolution(spark, data_dir).collect()
    mentions = Counter(
        row["email_address"].lower() for row in load(data_dir, ADDRESSES)
    )
    assert to_multiset(rows, ["email_address", "num_mentions"]) == to_multiset(
        mentions.items()
    )
    members = defaultdict(list)
    for row in rows:
        members[row.person_id, row.num_addresses].append(row.email_address)
    assert all(
        identity == (min(emails), len(emails)) for identity, emails in members.items()
    )
