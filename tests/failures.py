"""Fault injection that simulates repeated worker loss in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_machines(
    spark: SparkSession, pause_seconds: float = 0.02
) -> Iterator[list[int]]:
    """Simulate worker loss during the block's jobs, and yield a list of the affected job IDs.

    Spark then discards all shuffle output and has to recompute it from the lineage. Each job is
    affected at most once, so that it can still finish.
    """
    sc = spark.sparkContext
    stop_event = Event()
    affected_job_ids = []
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_failures() -> None:
        while not stop_event.wait(pause_seconds):
            active_job_ids = sc.statusTracker().getActiveJobsIds()
            if active_job_ids and not set(active_job_ids) & set(affected_job_ids):
                scheduler.workerRemoved("local", host, "lost for a test")
                affected_job_ids.extend(active_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            future.result()
