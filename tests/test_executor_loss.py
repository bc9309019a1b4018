"""Queries that partition rows into slices must return the same result when stages are recomputed."""

import threading
from contextlib import contextmanager

import pytest

from rxtally.queries import catalog
from rxtally.queries.sql import load_raw_statements
from tests.comparison import assert_matches_sql


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def unregister_shuffle_output() -> None:
        # Back off exponentially so that every query eventually completes.
        delay_seconds = 0.1
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.2

    thread = threading.Thread(target=unregister_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    ["claim_metrics", "price_changes", "negotiation_targets", "rebill_sequences"],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, sample_dir, name):
    with losing_shuffle_output(spark):
        assert_matches_sql(
            catalog()[name](spark, sample_dir), load_raw_statements()[name], sample_dir
        )
