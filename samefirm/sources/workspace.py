"""Stage intermediate tables in the cluster's shared checkpoint directory.

A staged table is computed once, survives executor loss, and has an accurate size for join planning.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from copy import copy
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.sources import files

MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# Most columns hold high-cardinality text, so fall back from dictionary encoding early.
_QUICK = {"parquet.dictionary.page.size": "65536"}
_COMPACT = _QUICK | {"compression": "zstd"}
_UNENCODED = {"compression": "none", "parquet.enable.dictionary": "false"}

_scoped_folders: ContextVar[list[files.TemporaryFolder] | None] = ContextVar(
    "folders", default=None
)
_staged_folders: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = (
    WeakKeyDictionary()
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="samefirm-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the checkpoint directory."""
    return (
        output_dir or f"{shared_folder(spark)}/samefirm-output/{job}-{uuid.uuid4().hex}"
    )


def stage(rows: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, optionally in another session."""
    return _store(rows, _create_temp_folder(rows.sparkSession), _QUICK, read_with)


def stage_compact(rows: DataFrame) -> DataFrame:
    """Stage with zstd, for keys and IDs that the default codec compresses poorly."""
    return _store(rows, _create_temp_folder(rows.sparkSession), _COMPACT)


def stage_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build`` and delete the intermediate tables it staged."""
    folder = _create_temp_folder(spark)
    with temporary_stages():
        return _store(build(), folder, _QUICK)


def release_staged(*staged_dfs: DataFrame) -> None:
    """Delete staged tables that will not be read again."""
    for df in staged_dfs:
        _staged_folders.pop(df).remove()


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, *(partial(stage, df) for df in dfs))


class Lookup:
    """A staged lookup table for joining to large tables.

    It is stored without compression or dictionary encoding, so its size on disk reflects the raw
    data size, and is broadcast only if that is small. Otherwise the join shuffles both sides. Use
    ``operators.skew`` if the join key may be skewed.
    """

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        folder = _create_temp_folder(df.sparkSession)
        self.rows = _store(df, folder, _UNENCODED)
        self.is_small = (
            files.size_in_bytes(spark, folder.location) <= MAX_BROADCAST_BYTES
        )

    def join_to(
        self, df: DataFrame, on: str | list[str] | Column, how: str = "inner"
    ) -> DataFrame:
        """Join with ``df`` on the left and this lookup table on the right."""
        return df.join(F.broadcast(self.rows) if self.is_small else self.rows, on, how)

    def renamed(self, column: str, name: str) -> "Lookup":
        """Return a lookup over the same staged data, with ``column`` renamed to ``name``."""
        lookup = copy(self)
        lookup.rows = self.rows.withColumnRenamed(column, name)
        return lookup


def _store(
    rows: DataFrame,
    folder: files.TemporaryFolder,
    options: dict[str, str],
    read_with: SparkSession | None = None,
) -> DataFrame:
    rows.write.options(**options).mode("append").parquet(folder.location)
    staged_df = (
        (read_with or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(folder.location)
    )
    _staged_folders[staged_df] = folder
    return staged_df


def _create_temp_folder(spark: SparkSession) -> files.TemporaryFolder:
    folder = files.TemporaryFolder(
        spark, f"{shared_folder(spark)}/samefirm-stage/{uuid.uuid4().hex}"
    )
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Return a new shared directory, deleted on JVM exit or when ``temporary_stages`` ends."""
    return _create_temp_folder(spark).location


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the tables staged inside the block on exit, to limit disk usage in long runs."""
    folders: list[files.TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(a)) for a in actions
        ]
        return [future.result() for future in futures]
