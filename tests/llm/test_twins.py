from collections import Counter

import pytest
from pyspark.sql import functions as F

from samefirm.llm.twins import resample_by_plan
from samefirm.sources.workspace import stage
from tests.support import physical_plan, rows


def take(spark, key_counts: list[tuple[int, int]]):
    """Build and resample a DataFrame from one (input row count, target row count) pair per key."""
    plan_rows = [
        (key, i, target) for key, (n, target) in enumerate(key_counts) for i in range(n)
    ]
    plan = stage(spark.createDataFrame(plan_rows, "key long, twin long, wanted long"))
    df = plan.select("key", F.struct("key", "twin").alias("row"))
    return resample_by_plan(df, plan, ["key"], F.max("wanted"))


@pytest.mark.parametrize("layout", ["many_partitions", "without_broadcasts"])
def test_target_count_is_split_evenly_across_rows_with_same_key(spark, request, layout):
    request.getfixturevalue(layout)
    key_counts = [
        (1, 0),
        (1, 1),
        (1, 3),
        (2, 1),
        (2, 2),
        (3, 7),
        (200, 1),
        (200, 290),
        (200, 0),
    ]
    copies = rows(take(spark, key_counts))
    for key, (n, target) in enumerate(key_counts):
        copies_per_row = [copies[key, i] for i in range(n)]
        assert (
            sum(copies_per_row) == target
            and max(copies_per_row) - min(copies_per_row) <= 1
        )


def test_avoids_shuffle_when_changes_can_be_broadcast(spark):
    resampled = take(spark, [(1, 0), (1, 1), (1, 2)])
    assert "hashpartitioning" not in physical_plan(resampled)
    assert rows(resampled) == Counter({(1, 0): 1, (2, 0): 2})
