"""Result tables with atomic commits, so a job can safely retry after failing at any point."""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plaudit.operators.joins import anti_join
from plaudit.operators.ranking import latest_per_key
from plaudit.runtime import files
from plaudit.runtime.scratch import COMPRESSION

COMMIT_MARKER = "_COMMITTED"
LAYOUT_FILE = "_layout.json"
DELETED = "_deleted"
COMPACT_AFTER = 16


@dataclass(frozen=True)
class Commit:
    """A committed write: a Parquet directory named `<number>-<kind>-<label>-<attempt>`."""

    path: str
    number: int
    kind: str
    label: str

    @classmethod
    def at(cls, path: str) -> "Commit":
        number, kind, label, _ = path.rsplit("/", 1)[1].split("-")
        return cls(path, int(number), kind, label)


class StoredTable:
    """A single-writer table stored as a sequence of Parquet directories.

    Each write goes to a new directory and is committed only once its marker file exists. Readers never
    see partial writes, and no files are overwritten or deleted. `add` takes a label, such as a load or
    micro-batch id, as an idempotency key and skips labels already committed, which makes retries safe.

    With a `key`, added rows are upserted; without one they are appended.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.key = list(key)

    def commits(self, before: str | None = None) -> list[Commit]:
        """List commits in order, optionally limited to those preceding the commit labelled `before`."""
        markers = files.glob_paths(self.spark, f"{self.path}/*/{COMMIT_MARKER}")
        commits = (
            Commit.at(marker.removesuffix(f"/{COMMIT_MARKER}")) for marker in markers
        )
        return list(takewhile(lambda commit: commit.label != before, commits))

    def exists(self, before: str | None = None) -> bool:
        return bool(self.commits(before))

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self.commits())

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Replace the table contents by committing `rows` as a full snapshot."""
        self._commit(rows, "full", "", self.commits(), partition_by)

    def add(self, rows: DataFrame, label: str) -> None:
        """Append or upsert rows, once per label. The commit contains only these rows, regardless of table size.

        In a keyed table, a row whose optional `DELETED` column is true is a tombstone that deletes its key.
        """
        if not re.fullmatch(r"\w+", label):
            raise ValueError(
                f"a label holds only letters, digits and underscores, not {label!r}"
            )
        commits = self.commits()
        if any(commit.label == label for commit in commits):
            return
        if self.key and DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, F.lit(False))
        self._commit(rows, "added", label, commits)
        if self.key and len(_active_commits(commits)) >= COMPACT_AFTER:
            self.replace(self.read())

    def accumulate(self, deltas_df: DataFrame, label: str) -> None:
        """Add deltas (one row per key) to the stored counts, once per label. Keys with all-zero counts are deleted."""
        count_cols = [column for column in deltas_df.columns if column not in self.key]
        totals_df = deltas_df
        if self.exists():
            stored_df = self.read().select(
                *self.key, F.struct(*count_cols).alias("_stored")
            )
            totals_df = deltas_df.join(stored_df, self.key, "left").select(
                *self.key,
                *(
                    (F.col(column) + F.zeroifnull(f"_stored.{column}")).alias(column)
                    for column in count_cols
                ),
            )
        self.add(
            totals_df.withColumn(
                DELETED, sum(F.abs(column) for column in count_cols) == 0
            ),
            label,
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state just before the commit labelled `before`."""
        commits = _active_commits(self.commits(before))
        if not commits:
            raise FileNotFoundError(f"no stored table at {self.path}")
        snapshot = [commit for commit in commits if commit.kind == "full"]
        incremental = commits[len(snapshot) :]
        if not (self.key and incremental):
            return reduce(
                DataFrame.unionByName,
                (self._scan(group) for group in (snapshot, incremental) if group),
            )

        commit_dfs = (
            self._scan([commit]).withColumn("_commit", F.lit(commit.number))
            for commit in incremental
        )
        changes_df = reduce(DataFrame.unionByName, commit_dfs)
        latest_df = (
            latest_per_key(changes_df, self.key, "_commit")
            if len(incremental) > 1
            else changes_df.drop("_commit")
        )
        upserts_df = latest_df.filter(~F.col(DELETED)).drop(DELETED)
        if not snapshot:
            return upserts_df
        if len(self.key) == 1:
            return anti_join(self._scan(snapshot), changes_df, *self.key).unionByName(
                upserts_df
            )
        return (
            self._scan(snapshot)
            .join(changes_df.select(self.key), self.key, "left_anti")
            .unionByName(upserts_df)
        )

    def read_added(self, label: str, with_deleted: bool = False) -> DataFrame:
        """Read the rows committed under a label. `with_deleted` includes tombstones and the `DELETED` column."""
        commits = [commit for commit in self.commits() if commit.label == label]
        if not commits:
            raise KeyError(f"{self.path} has no rows labelled {label!r}")
        df = self._scan(commits)
        return (
            df.filter(~F.col(DELETED)).drop(DELETED)
            if self.key and not with_deleted
            else df
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        layout = json.loads(
            files.read_text(self.spark, f"{commits[0].path}/{LAYOUT_FILE}")
        )
        if layout["key"] != self.key:
            raise ValueError(
                f"{self.path} was written with the key {layout['key']}, not {self.key}"
            )
        schema = StructType.fromJson(layout["schema"])
        return self.spark.read.schema(schema).parquet(
            *(commit.path for commit in commits)
        )

    def _commit(
        self,
        rows: DataFrame,
        kind: str,
        label: str,
        history: list[Commit],
        by: Sequence[str] = (),
    ) -> None:
        number = max((commit.number for commit in history), default=0) + 1
        commit_dir = f"{self.path}/{number:010d}-{kind}-{label}-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(*by).parquet(commit_dir, compression=COMPRESSION)
        layout = {"key": self.key, "schema": rows.schema.jsonValue()}
        files.write_text(self.spark, f"{commit_dir}/{LAYOUT_FILE}", json.dumps(layout))
        files.write_text(self.spark, f"{commit_dir}/{COMMIT_MARKER}", "")


def _active_commits(commits: Sequence[Commit]) -> Sequence[Commit]:
    """Return the latest full snapshot and all later commits, or every commit if there is no snapshot."""
    return commits[
        max(
            (index for index, commit in enumerate(commits) if commit.kind == "full"),
            default=0,
        ) :
    ]
