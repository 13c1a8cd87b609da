"""Test helpers for comparing results and inspecting Spark execution."""

import uuid
from collections import Counter
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from tests.made_up import SOURCES


def rows(table: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, (table.select(*columns) if columns else table).collect()))


def evaluate(spark, expression, values: list[tuple], schema: str) -> list:
    """Evaluate a column expression on each input row and return the results in order."""
    df = spark.createDataFrame(pd.DataFrame(values, dtype=object), schema)
    return [row[0] for row in df.select(expression).collect()]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the source tables registered as views."""
    with duckdb.connect() as connection:
        for source in SOURCES:
            path = Path(source.location(data_dir))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(source.name)
        return connection.sql(sql).to_arrow_table()


def assert_equals_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB query result, ignoring row order."""
    actual, expected = result_df.toArrow(), run_sql(sql, data_dir)
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    sort_keys = [
        (f.name, "ascending")
        for f in expected.schema
        if not pa.types.is_floating(f.type)
    ]
    actual, expected = (
        table.cast(expected.schema)
        .sort_by(sort_keys)
        .to_pandas(integer_object_nulls=True)
        for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=0, atol=1e-12, obj=data_dir)


def measure_io_bytes(spark, job: Callable[[], DataFrame]) -> int:
    """Return the total shuffle write, disk spill and output bytes to build and run a job."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job().write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc.statusTracker().getJobIdsForGroup(job_group)
    stages = {
        s.stageId(): s for job_id in job_ids for s in _get_retained_stages(sc, job_id)
    }.values()
    return sum(
        s.shuffleWriteBytes() + s.diskBytesSpilled() + s.outputBytes() for s in stages
    )


def _get_retained_stages(sc, job_id: int) -> list:
    """Return a job's retained stages. Long sessions may evict skipped stages, which do no I/O."""
    status_store = sc._jsc.sc().statusStore()
    stages = []
    for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds:
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    assert (
        len(stages) >= status_store.job(job_id).numCompletedStages()
    ), "a stage that ran is forgotten"
    return stages


def physical_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()
