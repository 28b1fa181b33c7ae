"""Multi-pass operators return the same result when shuffle files are lost mid-job."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import numpy as np
import pytest

from cartera.llm.embedding_dedup import similar_vector_groups
from cartera.llm.exact_dedup import exact_copy_groups
from cartera.llm.line_dedup import apply_line_bitmaps, line_keep_bitmaps
from cartera.llm.near_dedup import near_copy_groups
from cartera.llm.packing import pack_into_batches, word_count
from cartera.llm.substring_dedup import remove_duplicate_passages
from cartera.sources.literals import literal_rows
from tests.llm.corpus import create_corpus_df, edge_case_corpus
from tests.support import row_multiset

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

TEXT_OPERATORS = {
    "exact_dedup": exact_copy_groups,
    "line_dedup": lambda docs: apply_line_bitmaps(docs, line_keep_bitmaps(docs)),
    "near_dedup": near_copy_groups,
    "packing": lambda docs: pack_into_batches(docs, word_count(), max_length=100),
    "substring_dedup": lambda docs: remove_duplicate_passages(docs).drop("removed"),
}


@contextmanager
def losing_shuffles(spark) -> Iterator[set[int]]:
    """Simulate the loss of the only worker early in each job and yield the affected job IDs.

    The scheduler then unregisters all shuffle outputs and recomputes those that are still needed.
    """
    sc = spark.sparkContext
    affected_jobs = set()
    stop_event = Event()
    tracker = sc.statusTracker()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_worker_loss():
        while not stop_event.wait(0.005):
            active_jobs = list(tracker.getActiveJobsIds())
            # Spark aborts a stage after four failures, so only inject when a single job is active.
            if len(active_jobs) == 1 and affected_jobs.isdisjoint(active_jobs):
                affected_jobs.update(active_jobs)
                scheduler.workerRemoved("worker", host, "lost for the test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
        future.result()


def assert_recovers(operator, df):
    expected = row_multiset(operator(df))
    with losing_shuffles(df.sparkSession) as affected_jobs:
        actual = row_multiset(operator(df))
    assert affected_jobs
    assert actual == expected


@pytest.mark.parametrize("name", TEXT_OPERATORS)
def test_text_operators_recover_from_shuffle_loss(spark, name):
    assert_recovers(TEXT_OPERATORS[name], create_corpus_df(spark, edge_case_corpus()))


def test_embedding_dedup_recovers_from_shuffle_loss(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((40, 32)).repeat(5, axis=0) + rng.normal(
        0, 0.3, (200, 32)
    )
    rows = list(enumerate(vectors.tolist()))
    schema = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    assert_recovers(similar_vector_groups, literal_rows(spark, rows, schema))
