"""Small synthetic corpora and reference implementations shared across tests."""

import random
import re
import zlib

import duckdb
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' internal or output columns.
CLASHING_COLUMNS = "row key group size score kept digest tokens document id wins _salt common weight count piece length".split()


def random_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n\x0b\x0c\r", "en", None),
    (4, "Word", None, "web"),
    (5, "  two\nwords ", "en", "web"),
    (6, " two words\t\r\n", "en", "Web"),
    (7, "ÉTÉ été ok 中文 \U0001f600 a\x00b #<>| \x1c", "fr", "é"),
    (8, random_text(8, 30_000), "en", "books"),
    (9, "x" * 100_000, "en", "books"),
    (10, "la la la\n\n \nla la la\n \n" * 20, "es", ""),
    *[(11, random_text(11, 70), "de", "web")] * 3,
    (11, random_text(12, 80), "de", "web"),
    (None, random_text(11, 70), "de", "web"),
    (None, random_text(13, 60), "en", None),
    (-5, "12 34 ?!", "en", "web"),
]


def documents(spark, rows):
    """Build a documents DataFrame. Rows with only (doc_id, text) get a default language and source."""
    return make_dataframe(
        spark, DOCUMENT_SCHEMA, [(*row, "en", "web")[:4] for row in rows]
    )


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


def in_fold(doc_id, num_folds, fold):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def query_duckdb(query, docs):
    with duckdb.connect() as connection:
        return (
            connection.register("documents", docs.select("doc_id", "text").toArrow())
            .sql(query)
            .fetchall()
        )
