"""The labelled corpus: review texts with author gender and star rating.

It is built in three steps, in this order: filter to reviews with a text, a country and an author of known
gender; deduplicate on raw text within each country, keeping the lowest review id; normalise the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.names import UNKNOWN
from plaudit.functions.ratings import is_valid_rating
from plaudit.functions.text import digest, normalise
from plaudit.operators.joins import join_dimensions, bloom_semi_join
from plaudit.runtime.scratch import materialise
from plaudit.runtime.sizing import fits_broadcast

REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars", "text")


def _min_by_review_id(*columns: str) -> list[Column]:
    return [
        F.min("review_id").alias("review_id"),
        *(F.min_by(name, "review_id").alias(name) for name in columns),
    ]


def _filter_and_deduplicate(
    reviews: DataFrame,
    authors: DataFrame,
    business_countries: DataFrame,
    dedup_key: Column,
) -> DataFrame:
    with_text = (
        reviews.select(*REVIEW_COLUMNS)
        .filter(F.isnotnull("text"))
        .withColumn("text", dedup_key)
    )
    eligible = join_dimensions(
        with_text, key_source=reviews, business_id=business_countries, user_id=authors
    )
    return eligible.groupBy("text", "country").agg(
        *_min_by_review_id("gender", "stars")
    )


def corpus_labels(
    reviews: DataFrame, authors: DataFrame, business_countries: DataFrame
) -> DataFrame:
    """Return (country, review_id, gender, stars) for the corpus, shuffling digests instead of full texts."""
    return _filter_and_deduplicate(
        reviews, authors, business_countries, digest("text")
    ).drop("text")


def deduplicate_eligible_reviews(
    reviews: DataFrame, authors: DataFrame, business_countries: DataFrame
) -> DataFrame:
    """Return the rows of `corpus_labels` with their raw `text`.

    Texts are shuffled exactly once. If either dimension is too large to broadcast, the joins and the
    deduplication run on digests, and the texts are joined back to the remaining reviews at the end. Most
    other texts are filtered out in the scan stage, before that shuffle.
    """
    if fits_broadcast(authors) and fits_broadcast(business_countries):
        return _filter_and_deduplicate(
            reviews, authors, business_countries, F.col("text")
        )
    labels = materialise(corpus_labels(reviews, authors, business_countries), "labels")
    prefiltered = bloom_semi_join(reviews, labels, "review_id")
    if prefiltered is None:
        prefiltered = bloom_semi_join(reviews, business_countries, "business_id")
    texts = (
        (reviews if prefiltered is None else prefiltered)
        .select("review_id", "text")
        .filter(F.isnotnull("text"))
    )
    return labels.join(texts.dropDuplicates(["review_id"]), "review_id")


def labelled_corpus(
    reviews: DataFrame, authors: DataFrame, business_countries: DataFrame
) -> DataFrame:
    """Return (country, review_id, review, gender, stars). Normalised texts may be duplicated or empty."""
    deduplicated = deduplicate_eligible_reviews(reviews, authors, business_countries)
    return deduplicated.select(
        "country", "review_id", normalise("text").alias("review"), "gender", "stars"
    )


def count_text_duplicates(reviews: DataFrame) -> DataFrame:
    """Return the review with the lowest id for each exact text, with that text's row and review counts."""
    hashed = reviews.filter(F.isnotnull("text")).withColumn("text", digest("text"))
    return (
        hashed.groupBy(*REVIEW_COLUMNS)
        .count()
        .groupBy("text")
        .agg(
            *_min_by_review_id("user_id", "business_id", "stars"),
            F.sum("count").alias("row_count"),
            F.count("*").alias("review_count"),
        )
        .drop("text")
    )


def corpus_funnel(
    reviews: DataFrame,
    users: DataFrame,
    business_countries: DataFrame,
    country_step_name: str,
) -> DataFrame:
    """Count the rows remaining and dropped at each step of building one country's corpus, in a single scan."""
    filters = {
        country_step_name: F.isnotnull("country"),
        "author_listed": F.isnotnull("gender"),
        "gender_known": F.col("gender") != UNKNOWN,
        "has_text": F.isnotnull("text"),
    }
    passed = F.lit(True)
    passed_by_step = {"all": passed}
    for step, condition in filters.items():
        passed_by_step[step] = passed = passed & condition

    hashed = reviews.select(*REVIEW_COLUMNS).withColumn("text", digest("text"))
    per_text = (
        join_dimensions(
            hashed,
            "left",
            key_source=reviews,
            business_id=business_countries,
            user_id=users.select("user_id", "gender"),
        )
        .groupBy(F.when(passed, F.col("text")).alias("kept_text"))
        .agg(
            *_min_by_review_id("stars"),
            *(
                F.count_if(predicate).alias(step)
                for step, predicate in passed_by_step.items()
            ),
        )
    )
    rows_left = {
        **{step: F.zeroifnull(F.sum(step)) for step in passed_by_step},
        "distinct_text": F.count("kept_text"),
        "rated": F.count_if(F.isnotnull("kept_text") & is_valid_rating()),
    }
    steps = per_text.agg(F.array(*rows_left.values()).alias("counts")).select(
        "*", F.posexplode("counts")
    )
    return steps.select(
        (F.col("pos") + 1).alias("step_no"),
        F.get(F.lit(list(rows_left)), "pos").alias("step_name"),
        F.col("col").alias("rows_left"),
        F.zeroifnull(F.get("counts", F.col("pos") - 1) - F.col("col")).alias(
            "rows_dropped"
        ),
    )
