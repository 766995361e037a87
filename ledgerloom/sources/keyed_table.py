"""A Parquet table with atomic merges, for clusters without a transactional table format."""

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.types import StructType

from ledgerloom.operators.skew import join_lookup
from ledgerloom.sources.storage import OwnFolder, join_path, is_committed, list_names

_COMMIT_NAME_PATTERN = re.compile(r"(\d{10})-(snapshot|upsert|append)")


class KeyedTable:
    """A merge-on-read table stored as a snapshot followed by batches, each in an immutable, numbered folder.

    A commit is visible only once Spark has written its success marker, so an interrupted merge leaves the table
    unchanged. A merge writes only its own rows; after ``compact_after`` batches, compaction into a new snapshot
    keeps reads cheap. Commits before the latest snapshot are no longer read; see :meth:`retire`. Assumes a single
    writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        compact_after: int = 16,
    ):
        self.spark = spark
        self._location = location
        self._key = list(key)
        self._compact_after = compact_after
        self._schema: StructType | None = None
        self._written: dict[str, OwnFolder] = {}

    def exists(self) -> bool:
        """Return whether the table has any completed commit."""
        return bool(self._live_commits())

    def create_if_absent(self, build_snapshot: Callable[[], DataFrame]) -> "KeyedTable":
        """Write the initial snapshot unless the table already exists."""
        if not self.exists():
            self._commit(build_snapshot(), "snapshot")
        return self

    def version(self) -> int:
        """Return the version of the latest completed commit, or 0 if there is none."""
        return max(map(_number, self._live_commits()), default=0)

    def upsert(self, df: DataFrame) -> None:
        """Insert ``df``, replacing all existing rows with the same keys. Keys must not be null. Idempotent."""
        self._add_batch(df, "upsert")

    def append(self, df: DataFrame) -> None:
        """Append ``df``, keeping all existing rows."""
        self._add_batch(df, "append")

    def read(self, **join_limits: int) -> DataFrame:
        """Read the current state of the table. Later merges do not affect the returned DataFrame.

        Stored rows are joined only to the keys upserted since the latest snapshot, using :func:`join_lookup` with
        ``join_limits``: a small key set is broadcast; otherwise hot keys are salted.
        """
        return self._replay(self._require_commits(), **join_limits)

    def changes_since(self, version: int) -> DataFrame:
        """Return the current rows written after the given :meth:`version`, reading only the later batches.

        Returns the full table if ``version`` is 0 or one of those batches has been removed.
        """
        later_commits = [
            join_path(self._location, commit[0])
            for commit in self._started_commits()
            if int(commit[1]) > version
        ]
        if (
            not version
            or len(later_commits)
            < max(map(_number, later_commits), default=version) - version
        ):
            return self.read()
        batches = [
            commit
            for commit in later_commits
            if not commit.endswith("snapshot") and is_committed(self.spark, commit)
        ]
        return (
            self._replay(batches)
            if batches
            else self._replay(self._live_commits()[:1]).limit(0)
        )

    def history(self) -> DataFrame:
        """Return each commit's rows with its ``version``. Removed batches are represented by a later snapshot."""
        self._require_commits()
        history_locations = []
        for position, commit in enumerate(self._started_commits(), 1):
            is_redundant_snapshot = (
                history_locations
                and commit[2] == "snapshot"
                and int(commit[1]) == position
            )
            if not is_redundant_snapshot and is_committed(
                self.spark, location := join_path(self._location, commit[0])
            ):
                history_locations.append(location)
        version = regexp_extract(
            "_metadata.file_path", rf"{_COMMIT_NAME_PATTERN.pattern}/[^/]+\z", 1
        ).cast("int")
        return self.spark.read.parquet(*history_locations).withColumn(
            "version", version
        )

    def retire(self) -> list[str]:
        """Delete the superseded commits written by this instance and return the locations of other superseded commits.

        Those were written by earlier runs, and the caller is responsible for deleting them. Call this only when no
        reader depends on an earlier version of the table.
        """
        live_commits = self._live_commits()
        started_commits = [
            join_path(self._location, commit[0]) for commit in self._started_commits()
        ]
        superseded_commits = (
            started_commits[: started_commits.index(live_commits[0])]
            if live_commits
            else []
        )
        unowned_commits = [
            location for location in superseded_commits if location not in self._written
        ]
        for location in self._written.keys() & superseded_commits:
            self._written.pop(location).remove()
        return unowned_commits

    def _replay(self, commits: list[str], **join_limits: int) -> DataFrame:
        self._schema = self._schema or self.spark.read.parquet(commits[0]).schema
        batches = {
            commit: self.spark.read.schema(self._schema)
            .parquet(commit)
            .withColumn("_batch", lit(batch_index))
            for batch_index, commit in enumerate(commits)
        }
        df = reduce(DataFrame.union, batches.values())
        if upserts := [
            batches[commit] for commit in commits[1:] if commit.endswith("upsert")
        ]:
            upserted_keys = (
                reduce(DataFrame.union, upserts)
                .groupBy(self._key)
                .agg(F.max("_batch").alias("_from"))
            )
            df = join_lookup(df, upserted_keys, self._key, **join_limits).where(
                "_batch >= coalesce(_from, 0)"
            )
        return df.select(self._schema.names)

    def _add_batch(self, df: DataFrame, commit_type: str) -> None:
        commits = self._live_commits()
        self._commit(df, commit_type if commits else "snapshot")
        if len(commits) >= self._compact_after:
            self._commit(self.read(), "snapshot")

    def _commit(self, df: DataFrame, commit_type: str) -> None:
        next_version = (
            max((int(commit[1]) for commit in self._started_commits()), default=0) + 1
        )
        location = join_path(self._location, f"{next_version:010d}-{commit_type}")
        self._written[location] = OwnFolder(df, location)
        self._schema = df.schema

    def _started_commits(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(
                    _COMMIT_NAME_PATTERN.fullmatch,
                    list_names(self.spark, self._location),
                ),
            )
        )

    def _require_commits(self) -> list[str]:
        if not (commits := self._live_commits()):
            raise FileNotFoundError(f"No table has been stored at {self._location}")
        return commits

    def _live_commits(self) -> list[str]:
        """Return the locations of the latest completed snapshot and the completed batches after it, oldest first."""
        live_commits = []
        for commit in reversed(self._started_commits()):
            location = join_path(self._location, commit[0])
            if is_committed(self.spark, location):
                live_commits.insert(0, location)
                if commit[2] == "snapshot":
                    break
        return live_commits


def _number(commit: str) -> int:
    return int(_COMMIT_NAME_PATTERN.fullmatch(commit.rpartition("/")[2])[1])
