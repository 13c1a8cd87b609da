"""Output tables on plain Parquet with atomic commits.

Every write goes to a new numbered folder, which becomes visible only once Spark has written its
``_SUCCESS`` marker. Nothing is overwritten, renamed or deleted, so a failed write leaves the table
unchanged, even on object stores. Each table expects one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from samefirm.sources import files

_FULL, _PART, _CHANGES = "full", "part", "changes"


class _Commit(NamedTuple):
    number: int
    kind: str
    location: str


class _CommittedTable:
    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.compression = compression

    def _commits(self) -> list[_Commit]:
        commits = {}
        for marker in sorted(files.glob(self.spark, f"{self.location}/*-*-*/_SUCCESS")):
            folder = marker.rpartition("/")[0]
            version, kind, _ = folder.rpartition("/")[2].split("-")
            commits.setdefault(version, _Commit(int(version), kind, folder))
        return list(commits.values())

    def committed(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return [commit.number for commit in self._commits()]

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        version: int | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        if version is None:
            version = max(self.committed(), default=-1) + 1
        folder = f"{self.location}/{version:010d}-{kind}-{uuid.uuid4().hex}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            folder, partitionBy=list(partition_by) or None, compression=self.compression
        )
        if kind != _CHANGES:
            self.schema = df.schema

    def _read(self, commits: Sequence[_Commit]) -> DataFrame:
        if commits:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*(commit.location for commit in commits))
        if self.schema is None:
            raise FileNotFoundError(f"No finished write in {self.location}")
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(*null_columns)


class SnapshotTable(_CommittedTable):
    """A table where each write replaces the contents with a full snapshot."""

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a snapshot as ``version`` (by default the next one) and read the table back."""
        self._commit(df, _FULL, version, partition_by)
        return self.read()

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._read(self._commits()[-1:])

    def current_location(self) -> str:
        """Return a plain Parquet folder for external readers, compacting any pending merges."""
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"No finished write in {self.location}")
        if commits[-1].kind == _FULL:
            return commits[-1].location
        self.replace(self.read())
        return self.current_location()

    def superseded_locations(self) -> list[str]:
        """Return the commit folders that predate the latest snapshot and are safe to delete."""
        commits = self._commits()
        snapshot_version = max(
            (commit.number for commit in commits if commit.kind == _FULL), default=-1
        )
        return [
            commit.location for commit in commits if commit.number < snapshot_version
        ]

    def read_or_create(self, build_initial_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, initializing it from ``build_initial_df`` if it has no commits."""
        return self.read() if self.committed() else self.replace(build_initial_df())


class AppendTable(_CommittedTable):
    """An append-only table of numbered batches, each committed exactly once."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` as batch ``batch_id``, unless that batch is already committed."""
        if batch_id not in self.committed():
            self._commit(df, _PART, batch_id)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(self._commits())


class KeyedTable(SnapshotTable):
    """A merge-on-read table with upserts and deletes by key. A merge writes only changed keys."""

    # Compact into a full snapshot after this many merges to keep reads cheap.
    MAX_PENDING_MERGES = 16

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: str,
        schema: StructType | None = None,
        compression: str | None = None,
    ):
        super().__init__(spark, location, schema, compression)
        self.key = key

    def merge(
        self, upserts: DataFrame, deleted_keys: DataFrame | None = None
    ) -> DataFrame:
        """Apply deletes, replace all rows for each key in ``upserts``, and return the table."""
        changes = upserts.withColumn("_deleted", F.lit(False))
        if deleted_keys is not None:
            tombstones = deleted_keys.select(self.key, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        base, pending = self._current_commits()
        if not base:
            return self.replace(upserts)
        self._commit(changes, _CHANGES, None)
        needs_compaction = len(pending) + 1 >= self.MAX_PENDING_MERGES
        return self.replace(self.read()) if needs_compaction else self.read()

    def read(self) -> DataFrame:
        """Read the latest snapshot with all subsequent merges applied."""
        base, pending = self._current_commits()
        snapshot = self._read(base)
        if not pending:
            return snapshot
        reader = self.spark.read.schema(
            StructType(list(snapshot.schema)).add("_deleted", "boolean")
        )
        deltas = [
            reader.parquet(c.location).withColumn("_merge", F.lit(c.number))
            for c in pending
        ]
        changes = latest_changes = reduce(DataFrame.unionByName, deltas)
        if len(pending) > 1:
            recency_rank = F.rank().over(
                Window.partitionBy(self.key).orderBy(F.desc("_merge"))
            )
            latest_changes = changes.withColumn("_age", recency_rank).filter("_age = 1")
        unchanged = snapshot.join(changes.select(self.key), self.key, "left_anti")
        upserts = latest_changes.filter("NOT _deleted").select(*snapshot.columns)
        return upserts.unionByName(unchanged)

    def _current_commits(self) -> tuple[list[_Commit], list[_Commit]]:
        commits = self._commits()
        base = [commit for commit in commits if commit.kind == _FULL][-1:]
        return base, commits[commits.index(base[0]) + 1 :] if base else []
