"""Test column expressions against plain Python equivalents."""

import string
import sys
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plaudit.functions import arrays, dates, draws, names, text
from tests.support import make_dataframe

ALL_WHITE_SPACE = "".join(
    chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
)
ALPHABET = (
    ALL_WHITE_SPACE + string.punctuation + "abcXYZ019Éß’—寿🍕İΣ\u200b\u180e\ufeff"
)


def evaluate(spark, expression, values, sql_type="string"):
    input_df = make_dataframe(spark, f"x {sql_type}", [(value,) for value in values])
    return [row[0] for row in input_df.select(expression).collect()]


@settings(max_examples=8, deadline=None, database=None)
@given(texts=st.lists(st.text(ALPHABET, max_size=30), min_size=25, max_size=40))
def test_text_functions_match_python(spark, texts):
    texts = [*texts, "x".join(ALL_WHITE_SPACE)]
    expression = F.struct(
        text.words("x"), text.word_count("x"), text.normalise("x"), names.name_key("x")
    )
    for value, (words, count, normalised, key) in zip(
        texts, evaluate(spark, expression, texts)
    ):
        assert words == value.split()
        assert count == len(words)
        assert normalised == " ".join(
            "".join(
                " " if c in string.punctuation else c for c in value.lower()
            ).split()
        )
        assert key == max(value.lower().replace(".", " ").split(), key=len, default="")


@pytest.mark.parametrize(
    "function",
    [text.words, text.word_count, text.normalise, names.name_key, dates.parse_day],
)
def test_null_input_returns_null(spark, function):
    assert evaluate(spark, function("x"), [None]) == [None]


def test_name_key_returns_first_longest_word(spark):
    display_names = [
        "Mary John",
        "J. Robert",
        "Jane Smith",
        "...",
        "Mary-Jane",
        "😀😀😀 Jane",
    ]
    assert evaluate(spark, names.name_key("x"), display_names) == [
        "mary",
        "robert",
        "smith",
        "",
        "mary-jane",
        "jane",
    ]


def test_parse_day_parses_valid_dates(spark):
    cases = {
        "2016-02": "2016-02-01",
        "2016-02-29": "2016-02-29",
        "2016-05-31T23:30:00-08:00": "2016-05-31",
        "2016-05-31 whatever\nfollows": "2016-05-31",
        "0001-01-01": "0001-01-01",
        "1582-10-10": "1582-10-10",
        "9999-12-31": "9999-12-31",
    }
    assert evaluate(spark, dates.parse_day("x").cast("string"), cases) == list(
        cases.values()
    )


def test_parse_day_returns_null_for_invalid_dates(spark):
    invalid = [
        "",
        "2016",
        "2015-02-29",
        "2016-00",
        "0000-01-01",
        "2016-1-01",
        " 2016-01",
        "2016-01-01\n",
        "2016-01T10",
    ]
    assert evaluate(spark, dates.parse_day("x"), invalid) == [None] * len(invalid)


def test_month_end_handles_leap_years(spark):
    assert evaluate(spark, dates.month_end("x"), ["2016-02-10", "1900-02"]) == [
        date(2016, 2, 29),
        date(1900, 2, 28),
    ]


def test_adjacent_pairs(spark):
    pairs = evaluate(spark, text.adjacent_pairs(text.tokens("x")), ["", "a", "a b a"])
    assert pairs == [[], [("a", None)], [("a", "b"), ("b", "a"), ("a", None)]]


def test_pad_front_pads_and_truncates_on_left(spark):
    padded = evaluate(
        spark,
        arrays.pad_front("x", 3),
        [[], [7], [1, 2, 3], [1, 2, 3, 4]],
        "array<int>",
    )
    assert padded == [[0, 0, 0], [0, 0, 7], [1, 2, 3], [2, 3, 4]]


def test_one_hot(spark):
    labels = evaluate(spark, arrays.one_hot(F.col("x"), [1, 2, 3]), [2, 9, None], "int")
    assert labels == [[0, 1, 0], [0, 0, 0], [0, 0, 0]]


def test_argmax_returns_first_index_on_ties(spark):
    assert evaluate(
        spark,
        arrays.argmax("x"),
        [[0.1, 0.4, 0.4], [0.9], [-2.0, -1.0]],
        "array<double>",
    ) == [1, 0, 1]


def test_random_draws_are_uniform_and_independent_across_purposes(spark):
    first, second = (draws.uniform(7, purpose, "id") for purpose in ("first", "second"))
    minimum, maximum, mean, correlation = (
        spark.range(20_000)
        .agg(F.min(first), F.max(first), F.avg(first), F.corr(first, second))
        .first()
    )
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03


def test_parse_day_falls_back_to_custom_formats_in_order(spark):
    cases = {
        "2016-02": date(2016, 2, 1),
        "03/04/2016": date(2016, 3, 4),
        "13/04/2016": date(2016, 4, 13),
        "1.2.0001 23:59": date(1, 2, 1),
        **dict.fromkeys(
            [
                "30/02/2016",
                "01/01/0000",
                " 03/04/2016",
                "03/04/2016\n",
                "3/4/2016",
                "1x2x2016 00:00",
            ]
        ),
        None: None,
    }
    parsed_date = dates.parse_day(
        "text", ["MM/dd/yyyy", "dd/MM/yyyy", "d.M.yyyy HH:mm"]
    )
    assert (
        dict(
            make_dataframe(spark, "text string", zip(cases))
            .select("text", parsed_date)
            .collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="date format"):
        dates.parse_day("text", ["dd MMM yyyy"])
