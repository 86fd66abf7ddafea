"""Distinct, sorted sets held in array columns.

``collect_list`` and ``collect_set`` drop null values, but a null user is a
member of a subscriber set.  Members are therefore collected wrapped in a
struct (never null itself) and unwrapped afterwards.  ``sort_array`` orders
ascending with nulls first, also for null fields inside structs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wrap(c: str | Column, name: str = "m") -> Column:
    """Wrap a value in a struct so that collecting it keeps nulls."""
    return F.struct((F.col(c) if isinstance(c, str) else c).alias(name))


def members(wrapped_array: str | Column, name: str = "m") -> Column:
    """Unwrap an array of single-field structs made by :func:`wrap`."""
    arr = F.col(wrapped_array) if isinstance(wrapped_array, str) else wrapped_array
    return F.transform(arr, lambda x: x[name])


def sorted_members(wrapped_array: str | Column, name: str = "m") -> Column:
    """Unwrap and sort ascending, nulls first."""
    return F.sort_array(members(wrapped_array, name))


def catalog_of(value: str | Column, first: str | Column) -> Column:
    """Aggregate: the group's catalog, ``struct(value, first)`` sorted by value.

    Sorting once per group lets every later filter of the catalog come out
    sorted without sorting again per row.
    """
    v = F.col(value) if isinstance(value, str) else value
    f = F.col(first) if isinstance(first, str) else first
    return F.sort_array(F.collect_list(F.struct(v.alias("value"), f.alias("first"))))


def members_until(catalog: str | Column, bound: Column, strict: bool = False) -> Column:
    """Members of a catalog (see :func:`catalog_of`) first seen not after ``bound``.

    A catalog lists every distinct member of a group once, with the position
    at which it first appeared.  The cumulative set at any later position is
    then a filter of the catalog, so no per-row running aggregate is needed;
    the result keeps the catalog's order, ascending with nulls first.
    """
    cat = F.col(catalog) if isinstance(catalog, str) else catalog
    if strict:
        kept = F.filter(cat, lambda c: c["first"] < bound)
    else:
        kept = F.filter(cat, lambda c: c["first"] <= bound)
    return F.transform(kept, lambda c: c["value"])
