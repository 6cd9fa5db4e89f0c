"""Term frequencies and weights for word clouds.

A token is a sequence of at least two letters, digits, underscores or apostrophes, with any possessive `'s` stripped.
Numbers and stop words are dropped. A plural is merged into its singular if the singular occurs in the same group.

Singular and plural forms share a stem, so one aggregation by stem both counts them and detects whether the
singular occurs. This avoids a self-join on the vocabulary.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.text import adjacent_pairs
from plaudit.operators.counting import count_raw_tokens
from plaudit.operators.phrases import score_pairs
from plaudit.operators.ranking import top_per_group
from plaudit.runtime.scratch import materialise

CLOUD_SIZE = 200
TOKEN = r"[\p{L}\p{N}_][\p{L}\p{N}_']+"


def _tokens(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(TOKEN), 0)


def _truncate_when(token: Column, by: int, condition: Column) -> Column:
    return F.when(condition, F.left(token, F.length(token) - by)).otherwise(token)


def _strip_possessive(token_col: str) -> Column:
    return _truncate_when(F.col(token_col), 2, F.col(token_col).endswith("'s")).alias(
        token_col
    )


def _is_valid_token(token_col: str, stop_words: Collection[str]) -> Column:
    # Digits sort before all letters, so the comparison short-circuits the regex for nearly every token.
    is_number = (F.col(token_col) < "A") & F.col(token_col).rlike("^[0-9]+$")
    return ~F.col(token_col).isin([word.lower() for word in stop_words]) & ~is_number


def _is_plural(token_col: str) -> Column:
    return F.col(token_col).endswith("s") & ~F.col(token_col).endswith("ss")


def _stem(token_col: str) -> Column:
    return _truncate_when(F.col(token_col), 1, _is_plural(token_col))


def _term_from_stem(stem_col: str, only_plurals: Column) -> Column:
    return (
        F.when(only_plurals, F.concat(stem_col, F.lit("s")))
        .otherwise(F.col(stem_col))
        .alias("term")
    )


def count_terms(
    df: DataFrame,
    text_col: str,
    stop_words: Collection[str],
    by: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Count the terms in a text column of a batch or streaming DataFrame.

    Returns (by..., stem, term, occurrences). `copies` optionally names a column of per-row frequency weights.
    """
    return (
        df.select(
            *by,
            (F.col(copies) if copies else F.lit(1)).alias("uses"),
            F.explode(_tokens(text_col)).alias("token")
        )
        .select(*by, "uses", _strip_possessive("token"))
        .filter(_is_valid_token("token", stop_words))
        .select(
            *by,
            "uses",
            _stem("token").alias("stem"),
            _is_plural("token").alias("plural")
        )
        .groupBy(*by, "stem")
        .agg(
            _term_from_stem("stem", F.bool_and("plural")),
            F.sum("uses").alias("occurrences"),
        )
    )


def top_terms(
    counts: DataFrame, by: Sequence[str] = (), size: int = CLOUD_SIZE
) -> DataFrame:
    """Return each group's most frequent terms, with `term_rank` and a `weight` normalised to 1 for the top term."""
    order_by = [F.desc("occurrences"), "term"]
    if by:
        top_df = top_per_group(counts, by, order_by, size, "term_rank")
        return top_df.withColumn(
            "weight",
            F.col("occurrences") / F.max("occurrences").over(Window.partitionBy(*by)),
        )

    sortable_row = F.struct(
        -F.col("occurrences"), "term", F.struct(*counts.columns).alias("row")
    )
    top_rows = (
        counts.orderBy(*order_by)
        .limit(size)
        .agg(F.sort_array(F.collect_list(sortable_row))["row"].alias("rows"))
    )
    weight = F.col("col.occurrences") / F.get("rows", 0)["occurrences"]
    ranked = top_rows.select("rows", F.posexplode("rows"))
    return ranked.select(
        "col.*", (F.col("pos") + 1).alias("term_rank"), weight.alias("weight")
    )


def word_cloud(
    df: DataFrame,
    text_col: str,
    stop_words: Collection[str],
    by: Sequence[str] = (),
    size: int = CLOUD_SIZE,
    small_groups: bool = False,
) -> DataFrame:
    """Compute one word cloud per group, or one for all rows, returning (by..., term, occurrences, term_rank, weight).

    `small_groups` only affects performance. It skips the `count_raw_tokens` pre-aggregation, because small groups
    have too few repeated tokens to justify the extra shuffle.
    """
    if small_groups:
        counts = count_terms(df, text_col, stop_words, by)
    else:
        counts = count_terms(
            count_raw_tokens(df, text_col, by),
            "piece",
            stop_words,
            by,
            copies="occurrences",
        )
    return top_terms(counts.drop("stem"), by, size)


def word_cloud_with_collocations(
    df: DataFrame, text_col: str, stop_words: Collection[str], size: int = CLOUD_SIZE
) -> DataFrame:
    """Compute a word cloud with two-word collocations as terms, subtracting their counts from the individual words."""
    bigrams = (
        df.select(_tokens(text_col).alias("tokens"))
        .select(F.inline(adjacent_pairs("tokens")))
        .select(_strip_possessive("first_word"), _strip_possessive("second_word"))
        .filter(_is_valid_token("first_word", stop_words))
        .select(
            _stem("first_word").alias("first_word"),
            F.when(
                _is_valid_token("second_word", stop_words), _stem("second_word")
            ).alias("second_word"),
            _is_plural("first_word").alias("plural"),
        )
    )
    bigram_counts = bigrams.groupBy("first_word", "second_word").agg(
        F.count("*").alias("pair_count"), F.bool_and("plural").alias("plural")
    )
    pairs = materialise(bigram_counts, "pairs")
    terms = (
        pairs.withColumnRenamed("first_word", "word")
        .groupBy("word")
        .agg(
            _term_from_stem("word", F.bool_and("plural")),
            F.sum("pair_count").alias("count"),
        )
    )

    def make_delta(term: Column, sign: int) -> Column:
        return F.struct(term.alias("term"), (F.col("pair_count") * sign).alias("count"))

    first = F.col("first_term")
    second = F.col("second_term")
    count_deltas = score_pairs(pairs, terms).select(
        F.inline(
            F.array(
                make_delta(F.concat_ws(" ", first, second), 1),
                make_delta(first, -1),
                make_delta(second, -1),
            )
        )
    )
    net_counts = (
        count_deltas.unionByName(terms.drop("word"))
        .groupBy("term")
        .agg(F.sum("count").alias("occurrences"))
    )
    return top_terms(net_counts.filter(F.col("occurrences") > 0), size=size)
