"""Text tokenisation, word counting and normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space and the four ASCII separators. Java matches the named property several
# times faster than the equivalent explicit code point ranges.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
WORD = f"[^{WHITE_SPACE}]+"
PUNCTUATION_OR_SPACE = rf"[\p{{Punct}}{WHITE_SPACE}]+"


def words(text: Column | str) -> Column:
    """Split text into words on whitespace. Returns an empty array for blank text."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words. Returns 0 for blank text and null for null text."""
    return F.regexp_count(text, F.lit(WORD))


def normalise(text: Column | str) -> Column:
    """Lowercase the text, collapse runs of whitespace and ASCII punctuation into single spaces, and trim."""
    return F.trim(F.regexp_replace(F.lower(text), PUNCTUATION_OR_SPACE, " "))


def tokens(normalised_text: Column | str) -> Column:
    """Tokenise text that is already normalised. Much cheaper than `words`."""
    return F.array_remove(F.split(normalised_text, " "), "")


def adjacent_pairs(items: Column | str) -> Column:
    """Return one (first_word, second_word) bigram struct per element. The last has a null `second_word`."""
    next_items = F.slice(items, 2, F.array_size(items))
    return F.arrays_zip(items, next_items).cast(
        "array<struct<first_word: string, second_word: string>>"
    )


def digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest, used to compare texts without shuffling their full contents."""
    return F.unhex(F.sha2(text, 256))
