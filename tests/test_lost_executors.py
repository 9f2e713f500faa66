"""Tests that job results are unaffected by repeated executor loss."""

import threading
from contextlib import contextmanager

import pytest

from cartway.plans import baskets, routes, sheets
from tests.comparing import assert_same_table


@contextmanager
def losing_executors(spark):
    """Simulate executor loss by repeatedly dropping all shuffle outputs and cached blocks.

    The interval between losses grows exponentially so that every stage can finish, even on a slow machine.
    """
    jsc = spark.sparkContext._jsc
    stop_event = threading.Event()
    losses = []
    spark_env = jsc.sc().env()

    def simulate_executor_loss():
        while not stop_event.wait(0.3 * 1.1 ** len(losses)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd in jsc.getPersistentRDDs().values():
                rdd.unpersist(True)
            losses.append(True)

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    try:
        yield losses
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query", [baskets.basket_rules, routes.visit_routes, sheets.region_table]
)
def test_query_recovers_from_executor_loss(spark, small_dir, query):
    expected = query(spark, small_dir).toArrow()
    with losing_executors(spark) as losses:
        assert_same_table(query(spark, small_dir), expected)
    assert losses
