"""Strict, typed access to JSON.

Spark's JSON reader is lenient: it coerces the number 7 into a string column and ignores trailing content
after an object. These expressions use the VARIANT type instead, which preserves each value's original type.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from plaudit.functions.json_members import members

# Matches numbers that Spark's parser may round: those with an exponent or at least 19 consecutive digits.
ROUNDED_NUMBER = r"\d(?:[eE][+-]?\d++\s*+[,}]|\d{18})"


def parse_with_sentinel(line: Column | str) -> Column:
    """Wrap the line in a JSON array with a trailing sentinel and parse it into maps of field name to variant.

    Spark's parser stops after the first JSON value. To detect trailing content, the array ends in a sentinel object
    keyed by the line's hash, which is reached only if nothing else follows the line's object.
    """
    wrapped = F.concat(F.lit("["), line, F.lit(',{"'), _sentinel(line), F.lit('":0}]'))
    return F.try_variant_get(
        F.try_parse_json(wrapped), "$", "array<map<string, variant>>"
    )


def extract_single_object(parsed: Column | str, line: Column | str) -> Column:
    """Extract the fields from `parse_with_sentinel` output, or null if the line is not exactly one JSON object."""
    is_single_object = (F.array_size(parsed) == 2) & F.map_contains_key(
        F.get(parsed, 1), _sentinel(line)
    )
    return F.when(is_single_object, F.get(parsed, 0))


def reparse_if_needed(fields: Column, line: Column) -> Column:
    """Return `fields`, reparsing the line member by member if Spark rejected it or may have rounded a number.

    Nested values that exceed the limits of Spark's parser are replaced with an empty value of the same type.
    """

    @F.arrow_udf("map<string, string>")
    def split_members(lines: pa.Array) -> pa.Array:
        members_per_line = [
            None if text is None else members(text) for text in lines.to_pylist()
        ]
        return pa.array(members_per_line, pa.map_(pa.string(), pa.string()))

    def parse_value(_: Column, text: Column) -> Column:
        empty_value = F.concat(F.substring(text, 1, 1), F.substring(text, -1, 1))
        return F.coalesce(F.try_parse_json(text), F.try_parse_json(empty_value))

    line_to_reparse = F.when(
        F.isnull(fields) | line.rlike(ROUNDED_NUMBER), F.make_valid_utf8(line)
    )
    return F.coalesce(
        F.transform_values(split_members(line_to_reparse), parse_value), fields
    )


def _sentinel(line: Column | str) -> Column:
    return F.xxhash64(line).cast("string")


def json_type(value: Column) -> Column:
    """Return the type name: `long`, `double`, `boolean`, `string`, `array` or `struct`.

    A number is a `long` if it has no fraction or exponent and fits in 64 bits, and a `double` otherwise.
    Returns null for JSON null or a missing value.
    """
    type_names = {
        "BIGINT": "long",
        "DECIMAL": "double",
        "DOUBLE": "double",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "struct",
    }
    type_map = F.map_from_arrays(
        F.lit(list(type_names)), F.lit(list(type_names.values()))
    )
    return F.try_element_at(
        type_map, F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    )


def as_string(value: Column) -> Column:
    """Extract a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits, or null for any other value, including `5.0`."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_whole_number(value: Column) -> Column:
    """Extract a whole JSON number that fits in 64 bits, such as `5` or `5.0`, or null for any other value.

    `reparse_if_needed` normalises `5e0` to that form too, so doubles are never treated as whole numbers here.
    """
    sql_type = F.schema_of_variant(value)
    return F.when(
        (sql_type == "BIGINT") | sql_type.like("DECIMAL(%,0)"), value.try_cast("bigint")
    )
