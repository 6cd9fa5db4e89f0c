"""Column expressions for display names and gender codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plaudit.functions.text import words

FEMALE, MALE, UNKNOWN = 0, 1, 2


def name_key(name: Column | str) -> Column:
    """Return the longest word of a display name in lowercase, taking the first on ties.

    Dots are treated as separators so that initials are split from the name: `J.Robert` returns `robert`.
    Returns an empty string if the name has no words, and null if it is null.
    """
    return F.aggregate(
        words(F.translate(F.lower(name), ".", " ")),
        F.lit(""),
        lambda longest, word: F.when(
            F.length(word) > F.length(longest), word
        ).otherwise(longest),
    )


def gender_label(gender: Column) -> Column:
    """Map a gender code to its label. Null maps to `unknown`."""
    return (
        F.when(gender == FEMALE, "female")
        .when(gender == MALE, "male")
        .otherwise("unknown")
    )
