"""Star rating scale and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STARS = (1, 2, 3, 4, 5)


def is_valid_rating(rating_col: str = "stars") -> Column:
    """Check whether a rating is within the `STARS` range. Returns null for a null rating."""
    return F.col(rating_col).between(STARS[0], STARS[-1])
