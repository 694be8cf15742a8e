"""Array helpers that keep per-row text processing linear in the length of the text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark re-evaluates an outer expression for every element when it is referenced inside an array
    lambda. Binding it to a lambda variable first avoids that.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def indices(array: Column) -> Column:
    """Return the 0-based indices of an array."""
    return F.transform(array, lambda _, index: index)


def indices_where(array: Column, condition: Callable[[Column], Column]) -> Column:
    """Return the 0-based indices of ``array`` for which ``condition(index)`` is true."""
    return F.filter(indices(array), lambda index: condition(index))


def slice_inclusive(array: Column, first: Column, last: Column) -> Column:
    """Return the elements from index ``first`` to index ``last``, 0-based and inclusive.

    Inside a lambda, Spark's built-in ``slice`` copies the whole array regardless of the slice length.
    """
    return F.transform(F.sequence(first, last), lambda index: array[index])


def map_groups(
    array: Column, key: Callable[[Column], Column], func: Callable[[Column], Column]
) -> Column:
    """Sort an array and apply ``func`` to each group of consecutive elements with the same ``key``."""

    def map_sorted(sorted_array: Column) -> Column:
        def apply_to_group(
            group_ends: Column, last: Column, group_index: Column
        ) -> Column:
            first = F.coalesce(F.get(group_ends, group_index - 1) + 1, F.lit(0))
            return bind_once(slice_inclusive(sorted_array, first, last), func)

        def is_group_end(index: Column) -> Column:
            return ~key(sorted_array[index]).eqNullSafe(
                key(F.get(sorted_array, index + 1))
            )

        return bind_once(
            indices_where(sorted_array, is_group_end),
            lambda group_ends: F.transform(
                group_ends, lambda last, i: apply_to_group(group_ends, last, i)
            ),
        )

    return bind_once(F.sort_array(array), map_sorted)
