"""Helper expressions for array and map columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_size,
    coalesce,
    create_map,
    lit,
    nullif,
    try_divide,
    when,
)


def count_true(flags: Column) -> Column:
    """Return the number of true elements, or 0 for a null array."""
    return coalesce(array_size(F.filter(flags, lambda flag: flag)), lit(0))


def first_true_index(flags: Column) -> Column:
    """Return the 0-based index of the first true element, or null if there is none."""
    return (nullif(array_position(flags, True), lit(0)) - 1).cast("int")


def slice_after(values: Column, index: Column | int) -> Column:
    """Return the elements after the given 0-based index."""
    return F.slice(values, index + 2, array_size(values))


def list_sum(values: Column) -> Column:
    """Return the sum of the non-null elements as a double, or 0 if there are none."""
    return aggregate(values, lit(0.0), lambda acc, value: coalesce(acc + value, acc))


def list_mean(values: Column) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    return try_divide(list_sum(values), array_size(array_compact(values)))


def lookup(mapping: Mapping[str, object], key: Column) -> Column:
    """Look up the key in a small literal map, returning null if it is missing."""
    return create_map(*[lit(item) for pair in mapping.items() for item in pair])[key]


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    return array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )
