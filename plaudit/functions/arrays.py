"""Array column expressions for sequences, labels and score vectors."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def last(items: Column | str, count: int) -> Column:
    """Return the last `count` elements, or the whole array if it is shorter."""
    return F.slice(items, F.greatest(F.array_size(items) - count + 1, F.lit(1)), count)


def pad_front(ids: Column | str, length: int) -> Column:
    """Return the last `length` ids, left-padded with zeros if the array is shorter."""
    return F.concat(
        F.array_repeat(F.lit(0), length - F.array_size(ids)), last(ids, length)
    )


def one_hot(label: Column, classes: Sequence) -> Column:
    """One-hot encode `label` as an array with one double per class."""
    return F.array(*(label.eqNullSafe(value).cast("double") for value in classes))


def argmax(scores: Column | str) -> Column:
    """Return the zero-based index of the maximum score, taking the first on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def with_pushdown_barrier(value: Column) -> Column:
    """Return `value` unchanged, wrapped in a generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression into the predicate.
    It does not do so across a generator, which prevents an expensive expression from being evaluated multiple times.
    """
    return F.explode(F.array(value))
