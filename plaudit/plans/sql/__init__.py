"""What the jobs return, stated once more in plain DuckDB SQL so that tests can compare the two.

Each file is named for what it computes, and may select from other files by their names.
"""

import re
from importlib.resources import files

TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_expected_sql(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """One statement over the input tables that gives a job's result."""
    return with_ctes(f"SELECT * FROM {name}")


def with_ctes(statement: str) -> str:
    """A statement with the files that it draws on as common table expressions."""
    parts: dict[str, str] = {}

    def include(text: str) -> None:
        for used in TABLE_REFERENCE_PATTERN.findall(text):
            if used not in parts and has_expected_sql(used):
                include(
                    definition := (files(__name__) / f"{used}.sql").read_text(
                        encoding="utf-8"
                    )
                )
                parts[used] = definition

    include(statement)
    definitions = ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
    return f"WITH {definitions}\nSELECT * FROM ({statement})"
