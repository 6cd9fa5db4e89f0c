"""Read, validate and load dumps: the four JSON-lines files in which the platform exports its records."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.arrays import with_pushdown_barrier
from plaudit.functions.dates import parse_day
from plaudit.functions.json_values import (
    as_integer,
    as_string,
    as_whole_number,
    extract_single_object,
    parse_with_sentinel,
    reparse_if_needed,
)
from plaudit.runtime import files
from plaudit.runtime.sizing import repartition_if_small
from plaudit.sources.lines import read_lines
from plaudit.sources.stored import StoredTable
from plaudit.sources.tables import SCHEMAS, is_table

# The declared schemas: the parser for each field, and the fields of each record kind.
FIELD_READERS = {
    "review_id": as_integer,
    "user_id": as_string,
    "business_id": as_string,
    "date": as_string,
    "stars": as_whole_number,
    "text": as_string,
    "name": as_string,
    "member_since": as_string,
    "state": as_string,
}
FIELDS = {
    "review": ("review_id", "user_id", "business_id", "date", "stars", "text"),
    "tip": ("user_id", "business_id", "date", "text"),
    "user": ("user_id", "name", "member_since"),
    "business": ("business_id", "state"),
}
ID_FIELDS = {"review": "review_id", "user": "user_id", "business": "business_id"}
TABLE_NAMES = {
    "review": "reviews",
    "tip": "tips",
    "user": "users",
    "business": "businesses",
}
DATE_FIELDS = ("date", "member_since")
OK = "ok"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dialect:
    """Parsing options for a dump that differs from the declared schemas.

    `json_names` maps column names to JSON field names where they differ. With `text_review_ids`, the source review id
    is a string, preserved as `review_key`; with `hash_review_ids`, no source id is required. `review_id` is then a
    64-bit hash of that string or of the raw line, respectively. Dates matching one of `date_formats` are normalised
    to `yyyy-MM-dd`. `extra_fields` maps undeclared fields to SQL types; they are stored in an `extra` struct, and are
    null if they are missing or cannot be cast.
    """

    json_names: Mapping[str, str] | None = None
    hash_review_ids: bool = False
    extra_fields: Mapping[str, str] | None = None
    text_review_ids: bool = False
    date_formats: Sequence[str] = ()

    def value_of(self, column: str) -> Column:
        """Return a column's JSON value. The input must have a `json_fields` column."""
        if column == "review_id" and self.hash_review_ids:
            return F.xxhash64("line").cast("variant")
        return F.try_element_at(
            "json_fields", F.lit((self.json_names or {}).get(column, column))
        )

    def read(self, field: str, value: Column) -> Column:
        """Parse a declared field from its JSON value, returning null on a type mismatch."""
        if field == "review_id" and self.text_review_ids and not self.hash_review_ids:
            return F.when(F.isnotnull(as_string(value)), F.xxhash64(as_string(value)))
        return FIELD_READERS[field](value)

    def in_standard_form(self, field: str) -> Column:
        if field not in DATE_FIELDS or not self.date_formats:
            return F.col(field)
        fallback_date = F.when(
            F.isnull(parse_day(field)), parse_day(field, self.date_formats)
        )
        return F.coalesce(fallback_date.cast("string"), field)

    def extra_columns(self, kind: str = "review") -> dict[str, Column]:
        """Return the columns that a record kind has in addition to its declared fields."""
        fields = [
            self.value_of(name).try_cast(type_).alias(name)
            for name, type_ in (self.extra_fields or {}).items()
        ]
        columns = {"extra": F.struct(*fields)} if fields else {}
        if self.text_review_ids and kind == "review":
            columns["review_key"] = F.when(
                F.col("kind") == kind, as_string(self.value_of("review_id"))
            )
        return columns


def read_dump(
    spark: SparkSession, path: str, numbered: bool = True, whole: bool = False
) -> DataFrame:
    """Read (line_id, kind, line) rows from a dump directory or from a Parquet table of its lines.

    In a directory, each file name ends in its record kind and `.json`, as in `2018_review.json`; it may also be a
    directory of part files. A partial dump may omit some kinds, but `whole=True` requires a file for each. Callers
    that don't need `line_id` can pass `numbered=False` to avoid the cost of numbering raw lines.
    """
    if is_table(path):
        lines_df = spark.read.schema(SCHEMAS["dump_lines"]).parquet(path)
        return lines_df if numbered else lines_df.drop("line_id")
    file_paths = files.require_paths(
        spark, f"{path}/*{{{','.join(FIELDS)}}}.json", "JSON-lines files"
    )
    missing = [
        f"*{kind}.json"
        for kind in FIELDS
        if not any(name.endswith(f"{kind}.json") for name in file_paths)
    ]
    if whole and missing:
        raise FileNotFoundError(f"{path} has no file {', '.join(missing)}")
    kind = F.regexp_extract("file_path", rf".*({'|'.join(FIELDS)})\.json(?:/|$)", 1)
    return (
        read_lines(spark, file_paths, numbered)
        .withColumn("kind", kind)
        .drop("file_path", "file_name")
    )


def content_fingerprint(lines_df: DataFrame) -> str:
    """Build a commit label from a dump's line count and checksum, so a stored table can skip duplicate loads."""
    checksum = F.hex(F.bit_xor(F.xxhash64("line_id", "kind", "line")))
    return lines_df.agg(
        F.concat_ws("_", F.lit("dump"), F.count("*").cast("string"), checksum)
    ).first()[0]


def with_json_fields(lines_df: DataFrame) -> DataFrame:
    """Add `json_fields`, a map from field name to variant; null unless the `line` is exactly one JSON object."""
    df = lines_df.withColumn(
        "json_fields", with_pushdown_barrier(parse_with_sentinel("line"))
    )
    df = df.withColumn("json_fields", extract_single_object("json_fields", "line"))
    return df.withColumn(
        "json_fields",
        with_pushdown_barrier(reparse_if_needed(F.col("json_fields"), F.col("line"))),
    )


def validate(lines_df: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Add a `status` and the declared fields to a batch or streaming DataFrame of (kind, line) rows.

    The status is the first match among `blank`, `unknown_kind`, `malformed` (not exactly one JSON
    object), `wrong_type`, `no_id` and `ok`. Valid rows have their kind's fields populated and invalid
    rows retain the raw `line`; all other fields are null.
    """
    kind = F.col("kind")

    def get_raw_value(field: str) -> Column:
        is_declared = kind.isin(
            [name for name, fields in FIELDS.items() if field in fields]
        )
        return F.when(is_declared, dialect.value_of(field))

    raw_cols = {field: f"_raw_{field}" for field in FIELD_READERS}
    typed_df = (
        with_json_fields(lines_df)
        .withColumns({col: get_raw_value(field) for field, col in raw_cols.items()})
        .withColumns(
            {field: dialect.read(field, F.col(col)) for field, col in raw_cols.items()}
        )
    )
    type_mismatches = [
        F.isnull(field) & F.isnotnull(col) & ~F.is_variant_null(col)
        for field, col in raw_cols.items()
    ]
    missing_ids = [
        (kind == name) & F.isnull(field) for name, field in ID_FIELDS.items()
    ]
    status = (
        F.when(F.col("line").rlike(r"\A[ \t]*\z"), "blank")
        .when(~kind.isin(*FIELDS), "unknown_kind")
        .when(F.isnull("json_fields"), "malformed")
        .when(_any(type_mismatches), "wrong_type")
        .when(_any(missing_ids), "no_id")
        .otherwise(OK)
    )
    is_valid = F.col("status") == OK
    return typed_df.withColumn("status", status).select(
        *(column for column in lines_df.columns if column != "line"),
        "status",
        *(
            F.when(is_valid, dialect.in_standard_form(field)).alias(field)
            for field in FIELD_READERS
        ),
        *(
            F.when(is_valid, value).alias(name)
            for name, value in dialect.extra_columns().items()
        ),
        F.when(~is_valid, F.col("line")).alias("line"),
    )


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions)


def records(validated_df: DataFrame, kind: str, *extra_cols: str) -> DataFrame:
    """Return the valid records of one kind, selecting `extra_cols` followed by its declared fields."""
    return validated_df.filter(
        (F.col("kind") == kind) & (F.col("status") == OK)
    ).select(*extra_cols, *FIELDS[kind])


def line_counts(validated_df: DataFrame) -> DataFrame:
    """Count lines by record kind and validation status, returning (kind, status, lines)."""
    kind = (
        F.when(F.col("kind").isin(*FIELDS), F.col("kind"))
        .otherwise("other")
        .alias("kind")
    )
    return (
        validated_df.groupBy(kind, "status")
        .agg(F.count("*").alias("lines"))
        .orderBy("kind", "status")
    )


class LoadedDump:
    """A directory with one typed table per record kind and a quarantine table for invalid lines."""

    def __init__(self, spark: SparkSession, folder: str, dialect: Dialect = Dialect()):
        self.dialect = dialect
        self.tables = {
            kind: StoredTable(spark, f"{folder}/{name}")
            for kind, name in TABLE_NAMES.items()
        }
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")

    def load(self, validated_df: DataFrame, label: str) -> None:
        """Append validated lines to their tables. A retry with the same label skips tables already committed."""
        validated_df.persist()
        try:
            for kind, table in self.tables.items():
                table.add(
                    records(
                        validated_df, kind, "line_id", *self.dialect.extra_columns(kind)
                    ),
                    label,
                )
            invalid_df = validated_df.filter(F.col("status") != OK).select(
                "line_id", "kind", "status", "line"
            )
            self.quarantine.add(invalid_df, label)
        finally:
            validated_df.unpersist()

    def ledger(self) -> DataFrame:
        """Union the typed and quarantine tables, returning (line_id, kind, status) and all fields for every line."""
        dfs = [self.quarantine.read().drop("line")]
        for kind, table in self.tables.items():
            dfs.append(
                table.read().withColumns({"kind": F.lit(kind), "status": F.lit(OK)})
            )
        lines_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        return lines_df.select(
            "line_id", "kind", "status", *FIELD_READERS, *self.dialect.extra_columns()
        )


def import_dump(
    spark: SparkSession, path: str, folder: str, dialect: Dialect = Dialect()
) -> LoadedDump:
    """Load all four files of a dataset into typed tables in `folder`, and log line counts by kind and status."""
    lines_df = read_dump(spark, path, whole=True)
    loaded_dump = LoadedDump(spark, folder, dialect)
    loaded_dump.load(
        validate(repartition_if_small(lines_df), dialect), content_fingerprint(lines_df)
    )
    if log.isEnabledFor(logging.INFO):
        for kind, status, count in line_counts(loaded_dump.ledger()).collect():
            log.info("%s: %d lines %s", kind, count, status)
    return loaded_dump
