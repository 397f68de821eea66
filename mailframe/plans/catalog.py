"""Registry of plans, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from mailframe.plans import (
    archiving,
    curating,
    estimating,
    listing,
    parsing,
    people,
    reporting,
    streams,
    syncing,
    upkeep,
)

PLAN_MODULES = (
    syncing,
    listing,
    parsing,
    archiving,
    curating,
    upkeep,
    reporting,
    people,
    estimating,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in PLAN_MODULES
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
