"""Spark session setup for the CLI, and helpers for sharing a session between threads."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The JVM does not JIT-compile larger methods, so Spark skips whole-stage codegen above this limit.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression adds seconds to a wide projection.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **CODEGEN_SETTINGS,
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster config."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return builder.getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    The threads inherit the caller's job group, so cancelling the caller cancels their jobs too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_with_prefetch(
    spark: SparkSession, actions: Iterable[Callable], at_once: int
) -> Iterator:
    """Like ``run_concurrently``, but lazy, for results that do not all fit in memory.

    At most ``at_once`` actions are in flight, including the one whose result is being consumed.
    """
    futures = deque()
    with ThreadPoolExecutor(at_once) as pool:
        for action in actions:
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))
            if len(futures) == at_once:
                yield futures.popleft().result()
        while futures:
            yield futures.popleft().result()
