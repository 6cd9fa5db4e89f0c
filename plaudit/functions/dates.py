"""Date parsing and calendar month expressions."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"\A(?!0000)\d{4}-\d\d(?:\z|-\d\d(?:\z|[ T]))"
# Maps each date format token to its regex. Time fields are matched but not captured.
FORMAT_FIELDS = {
    "yyyy": r"(?<year>(?!0000)\d{4})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
    **dict.fromkeys(("HH", "mm", "ss"), r"\d\d"),
}


def parse_day(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse a date as `yyyy-MM` (first of the month), `yyyy-MM-dd` or one of `formats`; return null otherwise.

    Anything after a space or `T` following `yyyy-MM-dd` is ignored, so time zones cannot shift the date. Fallback
    `formats`, such as `dd.MM.yyyy`, are tried in order until one matches the entire string and yields a valid date.
    """
    iso_date = F.when(
        F.rlike(text, F.lit(ISO_DATE)), F.substring(text, 1, 10).try_cast("date")
    )
    return (
        F.coalesce(iso_date, *(_parse_formatted_date(text, fmt) for fmt in formats))
        if formats
        else iso_date
    )


def _parse_formatted_date(text: Column | str, fmt: str) -> Column:
    parts = [match[0] for match in re.finditer(r"([A-Za-z])\1*|.", fmt)]
    field_tokens = [part for part in parts if part.isascii() and part.isalpha()]
    date_fields = sorted(part[0] for part in field_tokens if part[0] in "Mdy")
    if not set(field_tokens) <= FORMAT_FIELDS.keys() or date_fields not in (
        ["M", "d", "y"],
        ["M", "y"],
    ):
        raise ValueError(
            f"a date format needs a year and a month, and has only {list(FORMAT_FIELDS)}: {fmt!r}"
        )
    pattern = (
        rf"\A{''.join(FORMAT_FIELDS.get(part) or re.escape(part) for part in parts)}\z"
    )
    replacement = "${year}-${month}-" + ("${day}" if "d" in date_fields else "1")
    return F.when(
        F.rlike(text, F.lit(pattern)),
        F.regexp_replace(text, pattern, replacement).try_cast("date"),
    )


def month_end(text: Column | str) -> Column:
    """Parse `text` with `parse_day` and return the last day of its month, the key for monthly series."""
    return F.last_day(parse_day(text))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
