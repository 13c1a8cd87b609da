"""Check that job results are unchanged by repeated simulated executor loss."""

import threading
from contextlib import contextmanager

import pytest

from samefirm.plans import entities
from tests.support import rows


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by periodically unregistering all shuffle map output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        for _ in range(40):
            if stop_event.wait(0.15):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=inject_shuffle_loss)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize("job", [entities.entity_clusters])
def test_results_are_unchanged_after_shuffle_output_loss(spark, odd_dir, job):
    with losing_shuffle_output(spark):
        actual = rows(job(spark, odd_dir))
    assert actual == rows(job(spark, odd_dir))
