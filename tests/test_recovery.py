"""Test that results are unchanged when shuffle output is lost mid-query, as happens on executor loss."""

import threading
from contextlib import contextmanager

import pytest

from pressgauge.queries.catalog import all_queries
from tests.helpers import assert_same_rows, collect_rows

QUERIES = all_queries()


@contextmanager
def losing_shuffle_output(spark):
    """Repeatedly unregister all map output, backing off exponentially so that every job can still finish."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    executor_id = spark.conf.get("spark.executor.id")

    def remove_map_outputs():
        interval = 0.2
        while not stop_event.wait(interval):
            tracker.removeOutputsOnExecutor(executor_id)
            interval *= 1.3

    thread = threading.Thread(target=remove_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    # These queries assign row numbers per partition, generate random numbers, merge sketches or iterate.
    [
        "article_row_ids",
        "category_levels",
        "source_mean_bootstrap",
        "approx_source_vocabulary",
        "title_phrase_groups",
    ],
)
def test_stage_recomputation_is_deterministic(spark, awkward_dir, set_conf, name):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected = collect_rows(QUERIES[name](spark, awkward_dir))
    with losing_shuffle_output(spark):
        assert_same_rows(QUERIES[name](spark, awkward_dir), expected)
