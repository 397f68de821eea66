"""Column functions for normalizing and matching mailbox names."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit

JUNK_MAILBOX = "Bulk Mail"
SENT_MAILBOX = "Sent"


def unquote_mailbox(mailbox: Column | str) -> Column:
    """Strip surrounding double quotes, which servers add to mailbox names inconsistently."""
    return btrim(mailbox, lit('"'))


def is_in_mailbox(name: str) -> Column:
    """Check whether the `mailbox` column equals `name`, ignoring surrounding quotes."""
    return unquote_mailbox("mailbox") == name.strip('"')
