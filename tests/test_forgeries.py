"""All names and addresses in these tests are fictitious."""

from mailframe.operators.forgeries import find_spoofed_names
from mailframe.schemas import ADDRESSES, HOSTS, MESSAGES
from tests.support.rows import address, to_multiset, create_df, host, message


def collect_forgeries(spark, addresses: list[dict]):
    messages = [message(1), message(2, '"Bulk Mail"')]
    hosts = [host("bank.example", "work"), host("Shop.example", "shop")]
    tables = zip((MESSAGES, ADDRESSES, HOSTS), (messages, addresses, hosts))
    spoofed_df = find_spoofed_names(*(create_df(spark, *table) for table in tables))
    return to_multiset(
        spoofed_df,
        ["uid", "email_address", "shown_address", "shown_category", "is_junk"],
    )


def test_flags_sender_only_if_first_display_name_address_has_unrelated_host(spark):
    assert collect_forgeries(
        spark,
        [
            address(1, "from", "X@Evilbank.example", name="Help <HELP@bank.example>"),
            address(1, "from", "x@evilbank.example", name="help@Bank.example."),
            address(
                2, "from", "y@evil.example", '"Bulk Mail"', name="@@ a@b c@shop.example"
            ),
            address(
                1, "from", "a@mail.bank.example", name="a@bank.example b@other.example"
            ),
            address(1, "from", "a@Bank.example", name="a@mail.bank.example"),
            address(1, "from", "a@evil.example"),
            address(1, "to", "a@evil.example", name="a@bank.example"),
            address(1, "from", "a@evil.example", '"Inbox"', name="a@bank.example"),
        ],
    ) == to_multiset(
        [
            (1, "x@evilbank.example", "help@bank.example", "work", False),
            (2, "y@evil.example", "c@shop.example", None, True),
        ]
    )


def test_pathological_display_names_do_not_hang_or_overflow(spark):
    long_address = "a@b" + ".c" * 100_000
    names = ["a" * 500_000 + "@", long_address]
    actual = collect_forgeries(
        spark, [address(1, "from", "x@y.example", name=name) for name in names]
    )
    assert actual == to_multiset([(1, "x@y.example", long_address, None, False)])
