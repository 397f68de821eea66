"""Host categories. Curators can set any free-text value; only these have special meaning."""

from pyspark.sql import Column
from pyspark.sql.functions import col

UNDECIDED = "??"
SPAM = "spam"
RECRUITER = "recruiter"
COMMON_CATEGORIES = (SPAM, RECRUITER, "newsletter", "shop", "work", "personal")


def is_undecided() -> Column:
    """Return whether `category` is null or UNDECIDED. The result is never null."""
    return col("category").isNull() | (col("category") == UNDECIDED)
