"""Track processed versions so a change feed can arrive in arbitrary batches and out of order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.operators.changes import get_latest_per_key
from samefirm.sources.outputs import KeyedTable
from samefirm.sources.workspace import Lookup, stage


class VersionStore:
    """A persistent table of the latest ``version`` per key, including deleted keys.

    Apply the changes returned by ``news`` before passing them to ``record``. If a run fails in
    between, the retry gets the same changes.
    """

    def __init__(
        self, spark: SparkSession, location: str, key: str, version: Sequence[str]
    ):
        self._table = KeyedTable(spark, location, key)
        self._key = key
        self._version = version

    def news(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key, unless the same or a newer version is recorded."""
        latest = stage(get_latest_per_key(changes, self._key, self._version))
        if not self._table.committed():
            return latest
        version = F.struct(*self._version)
        stored = Lookup(latest.select(self._key)).join_to(
            self._table.read(), self._key, "left_semi"
        )
        joined = latest.join(
            stored.select(self._key, version.alias("_seen")), self._key, "left"
        )
        return stage(
            joined.filter(F.isnull("_seen") | (version > F.col("_seen"))).drop("_seen")
        )

    def record(self, changes: DataFrame) -> None:
        """Upsert the versions of ``changes`` to mark them as processed."""
        self._table.merge(changes.select(self._key, *self._version))
