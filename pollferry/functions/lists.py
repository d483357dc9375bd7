"""Helpers for array columns that may be null or contain null elements."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_length(items: Column | str) -> Column:
    """Return the array size including null elements, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")


def or_empty(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def drop_nulls(items: Column | str) -> Column:
    """Remove null elements, preserving order. A null array becomes empty."""
    return or_empty(F.filter(items, lambda item: item.isNotNull()))


def count_where(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy ``predicate``."""
    return list_length(F.filter(items, predicate))


def list_sum(numbers: Column | str, result_type: str) -> Column:
    """Sum the non-null elements as ``result_type``. Return 0 if there are none."""
    return F.aggregate(
        drop_nulls(numbers), F.lit(0).cast(result_type), lambda acc, x: acc + x
    )


def values_by_rank(items: Column, value_field: str, rank_field: str) -> Column:
    """Return the non-null ``value_field`` values of an array of structs, sorted by ``rank_field`` descending.

    The sort is stable and puts null ranks last.
    """
    with_sort_keys = F.transform(
        items,
        lambda item, index: F.struct(
            item[rank_field].alias("rank"),
            (-index).alias("tie"),
            item[value_field].alias("value"),
        ),
    )
    return drop_nulls(F.sort_array(with_sort_keys, asc=False)["value"])
