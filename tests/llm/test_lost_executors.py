"""Verify that shuffle-heavy operators return exact results despite repeated loss of shuffle files."""

import threading

import pytest

from sunledger.llm.exact_dedup import find_exact_duplicates
from sunledger.llm.near_dedup import find_near_duplicates
from sunledger.llm.substring_dedup import remove_repeated_passages
from tests.llm.brute_force import near_duplicate_components, remove_repeated_substrings
from tests.llm.corpora import make_corpus, random_text

TEXTS = {
    doc_id: f"{random_text(doc_id % 20, 80)} {random_text(100 + doc_id % 60, 3)}"
    for doc_id in range(120)
}
JOBS_PER_LOSS = 3


@pytest.fixture
def losses(spark):
    """Simulate losing the worker that holds all shuffle files every few jobs, and yield the affected job IDs."""
    scala_context = spark.sparkContext._jsc.sc()
    host = scala_context.env().blockManager().blockManagerId().host()
    affected_job_ids = []
    stop_event = threading.Event()

    def inject_worker_failures() -> None:
        while not stop_event.wait(0.01):
            job_id = max(
                spark.sparkContext.statusTracker().getActiveJobsIds(), default=None
            )
            if job_id is not None and (
                not affected_job_ids or job_id >= affected_job_ids[-1] + JOBS_PER_LOSS
            ):
                scala_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )
                affected_job_ids.append(job_id)

    thread = threading.Thread(target=inject_worker_failures)
    thread.start()
    yield affected_job_ids
    stop_event.set()
    thread.join()


def test_exact_dedup_recovers_from_executor_loss(spark, losses):
    result_df = find_exact_duplicates(make_corpus(spark, TEXTS.items())).select(
        "doc_id", "keep_id", "group_size"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (doc_id, doc_id % 60, 2) for doc_id in TEXTS
    ]
    assert len(losses) > 1


def test_near_dedup_recovers_from_executor_loss(spark, losses):
    result_df = find_near_duplicates(make_corpus(spark, TEXTS.items())).select(
        "doc_id", "component_id"
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        near_duplicate_components(TEXTS, 5).items()
    )
    assert len(losses) > 1


def test_substring_dedup_recovers_from_executor_loss(spark, losses):
    result_df = remove_repeated_passages(
        make_corpus(spark, TEXTS.items()), block_bytes=8192
    ).select("doc_id", "kept")
    expected = [
        (doc_id, remaining)
        for doc_id, (_, remaining) in sorted(
            remove_repeated_substrings(TEXTS, 100).items()
        )
    ]
    assert sorted(map(tuple, result_df.collect())) == expected
    assert len(losses) > 1
