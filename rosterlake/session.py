"""SparkSession setup, temporary config settings, and concurrent execution of Spark actions."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over this size. Whole-stage codegen exceeds it on wide tables.
CODEGEN_METHOD_LIMIT_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **CODEGEN_METHOD_LIMIT_SETTINGS,
}

# A single-machine batch job benefits more from GC throughput than from short pauses.
LOCAL_DEFAULTS = {"spark.driver.extraJavaOptions": "-XX:+UseParallelGC"}

_tuning_lock = threading.Lock()
_tuning_ref_counts: Counter[tuple[int, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("rosterlake")
    if master:
        builder = builder.master(master).config(
            map=LOCAL_DEFAULTS if _is_local(master) else {}
        )
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return _is_local(spark.sparkContext.master)


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings, skipping any that the user has set explicitly.

    Settings are reference-counted so that blocks can overlap across threads: each is unset when
    the last block using it exits.
    """
    applied_keys = []
    with _tuning_lock:
        for key, value in settings.items():
            if _tuning_ref_counts[id(spark), key] or spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                _tuning_ref_counts[id(spark), key] += 1
                applied_keys.append(key)
    try:
        yield
    finally:
        with _tuning_lock:
            for key in applied_keys:
                _tuning_ref_counts[id(spark), key] -= 1
                if not _tuning_ref_counts[id(spark), key]:
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in argument order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
