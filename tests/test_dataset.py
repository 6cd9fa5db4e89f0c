"""Tests for the main analyses on a dataset loaded from raw files and small enough to verify by hand."""

import json
from datetime import date

import pytest

from plaudit import Dialect, open_dump
from plaudit.operators.series import align_series
from tests.support import assert_same_rows, to_tuples

JAN = date(2016, 1, 31)
FEB = date(2016, 2, 29)
MAR = date(2016, 3, 31)
APR = date(2016, 4, 30)

# All people and reviews are synthetic.
FILES = {
    "user": (
        "user_id name joined",
        [
            ("u1", "Mary John", "2015-01"),
            ("u2", "J. Robert", "2015-01"),
            ("u3", "Casey", "2015-02"),
            ("u4", "Jane Smith", "2015-03-09"),
            ("u5", "...", "2015-03"),
        ],
    ),
    "business": (
        "business_id state tags",
        [("b1", "AZ", ["bar"]), ("b2", "ON", "cafe"), ("b3", "NY"), ("b4", "EDH")],
    ),
    "review": (
        "review_id user_id business_id date stars text",
        [
            (1, "u1", "b1", "2016-01-05", 5, "Great food!"),
            (2, "u2", "b1", "2016-01-05", 4, "great  food"),
            (3, "u1", "b2", "2016-02-10", 1, "Don't go.\nBad food"),
            (4, "u3", "b1", "2016-04-01", 3, "Great food!"),
            (5, "u5", "b1", "2016-04-30", 2, "meh"),
            (6, "u4", "b3", "2016-04-15", 5, "Café—ok"),
        ],
    ),
    "tip": (
        "user_id business_id date text",
        [("u2", "b4", "2016-01-31", "Try it"), ("u3", "b4", "2016-03-01", "")],
    ),
}
NAME_FILES = {
    "a.txt": "Mary,F,70\nMary,M,1\nRobert,M,60\nCasey,F,5\nCasey,M,8\nJane,F,9\n",
    "b.txt": "Casey,F,3\r\nJohn,M,40\r\nSmith,M,2",
    "ignored.csv": "Mary,M,999\n",
}


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    dump_dir = tmp_path_factory.mktemp("data")
    names_dir = tmp_path_factory.mktemp("names")
    for kind, (fields, rows) in FILES.items():
        lines = [json.dumps(dict(zip(fields.split(), row))) for row in rows]
        (dump_dir / f"export_{kind}.json").write_text("\n".join([*lines, '{"cut off']))
    for filename, content in NAME_FILES.items():
        (names_dir / filename).write_bytes(content.encode())
    dialect = Dialect(
        json_names={"member_since": "joined"}, extra_fields={"tags": "array<string>"}
    )
    return open_dump(spark, str(dump_dir), str(names_dir), dialect)


def test_name_dictionary_sums_across_files_and_resolves_ties_as_female(dataset):
    expected = [
        ("casey", 8, 8, 0),
        ("jane", 9, 0, 0),
        ("john", 0, 40, 1),
        ("mary", 70, 1, 0),
        ("robert", 0, 60, 1),
    ]
    assert_same_rows(dataset.name_dictionary, [*expected, ("smith", 0, 2, 1)])


def test_gender_is_inferred_from_surname_when_longer_than_first_name(dataset):
    genders = dict(to_tuples(dataset.users.select("user_id", "gender")))
    assert genders == {"u1": 0, "u2": 1, "u3": 0, "u4": 1, "u5": 2}


def test_sql_can_query_enriched_views(dataset):
    statement = "SELECT sum(word_count) FROM reviews JOIN known_gender_users USING (user_id) WHERE gender = :gender"
    assert dataset.sql(statement, gender=0).first()[0] == 8


def test_sql_can_query_configured_extra_fields(dataset):
    tagged = dataset.sql(
        "SELECT business_id, extra.tags FROM business WHERE extra.tags IS NOT NULL"
    )
    assert to_tuples(tagged) == [("b1", ["bar"])]


def test_monthly_activity_is_sorted_by_date_and_omits_empty_months(dataset):
    assert to_tuples(dataset.monthly_activity("reviews").drop("source")) == [
        (JAN, 2),
        (FEB, 1),
        (APR, 3),
    ]


@pytest.mark.parametrize(
    "country, source, shares",
    [
        ("USA", "reviews", [(JAN, 0.4), (FEB, 0.2), (APR, 0.4)]),
        ("CAN", "reviews", [(JAN, 0.5), (FEB, 0.5)]),
        ("UK", "tips", [(JAN, 0.5), (MAR, 0.5)]),
        ("DEU", "reviews", []),
    ],
)
def test_cohort_activity_includes_posts_from_other_countries(
    dataset, country, source, shares
):
    assert (
        to_tuples(dataset.cohort_activity(country, source).select("month_end", "share"))
        == shares
    )


def test_gender_series_align_with_missing_months_zero_filled(dataset):
    series = dataset.cohort_activity("USA", "reviews", by_gender=True)
    female, male = (
        series.filter(f"gender = {code}").selectExpr("month_end", f"share AS s{code}")
        for code in (0, 1)
    )
    assert_same_rows(
        align_series([male, female]),
        [(JAN, 1, 1 / 3), (FEB, 0, 1 / 3), (MAR, 0, 0), (APR, 0, 1 / 3)],
    )
    with pytest.raises(ValueError, match="different names"):
        align_series([male, male])


def test_gender_counts_omit_periods_with_only_one_gender(dataset):
    assert to_tuples(dataset.gender_counts("reviews").drop("source")) == [
        (date(2016, 1, 5), 1, 1)
    ]
    assert to_tuples(dataset.gender_counts("reviews", per="month").drop("source")) == [
        (JAN, 1, 1),
        (APR, 1, 1),
    ]
    assert to_tuples(dataset.gender_counts("users")) == [(date(2015, 1, 31), 1, 1)]


def test_deduplication_runs_before_normalisation(dataset):
    assert_same_rows(
        dataset.labelled_corpus(), [(1, "great food", 0, 5), (2, "great food", 1, 4)]
    )
    assert_same_rows(dataset.corpus_labels(), [(1, 0, 5), (2, 1, 4)])
    assert_same_rows(dataset.labelled_corpus("CAN"), [(3, "don t go bad food", 0, 1)])


def test_word_cloud_uses_english_stop_words_by_default(dataset):
    cloud = to_tuples(dataset.word_cloud(dataset.reviews))
    assert cloud[:2] == [("food", 4, 1, 1.0), ("great", 3, 2, 0.75)]
    assert "don't" not in [term for term, *_ in cloud]


def test_rejects_invalid_arguments(dataset):
    with pytest.raises(ValueError, match="source"):
        dataset.gender_counts("photos")
    with pytest.raises(ValueError, match="source"):
        dataset.monthly_activity("users")
    with pytest.raises(ValueError, match="country"):
        dataset.cohort_activity("Atlantis")
    with pytest.raises(ValueError, match="per"):
        dataset.gender_counts("tips", per="week")


def test_line_counts_include_malformed_lines(dataset):
    accepted_counts = [(kind, "ok", len(rows)) for kind, (_, rows) in FILES.items()]
    assert_same_rows(
        dataset.raw("line_counts"),
        accepted_counts + [(kind, "malformed", 1) for kind in FILES],
    )
