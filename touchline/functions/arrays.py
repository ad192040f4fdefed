"""Small array helpers for parsed documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def n_items(arr: Column) -> Column:
    """Number of elements, 0 for an absent array."""
    return F.coalesce(F.size(arr), F.lit(0))


def sum_over(arr: Column, fn) -> Column:
    """Sum of ``fn(element)`` over an array, 0 for an absent array."""
    return F.coalesce(F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + fn(x).cast("bigint")), F.lit(0).cast("bigint"))
