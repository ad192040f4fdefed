"""Expressions over parsed XML arrays: first or last child text, and ``Stat`` pivots.

Parsed documents keep repeated children as arrays in document order, so "first"
and "last" are array positions.  A ``Stat`` list is pivoted with ``filter`` and
``try_element_at`` rather than a map, because one type may repeat.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_text(arr: Column) -> Column:
    """The first element of an array of texts, null when absent or empty."""
    return F.try_element_at(arr, F.lit(1))


def last_text(arr: Column) -> Column:
    """The last element of an array of texts, null when absent or empty."""
    return F.try_element_at(arr, F.lit(-1))


def last_where(arr: Column, pred) -> Column:
    """The last element of an array of structs that satisfies ``pred``."""
    return F.try_element_at(F.filter(arr, pred), F.lit(-1))


def last_stat(stats: Column, stat_type: str, type_field: str = "_Type", value_field: str = "_VALUE") -> Column:
    """Text of the last ``Stat`` of one type, compared exactly."""
    hit = last_where(stats, lambda s: s[type_field] == F.lit(stat_type))
    return hit[value_field]
