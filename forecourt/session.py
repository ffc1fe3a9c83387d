"""Helpers for creating and configuring a Spark session and submitting jobs to it."""

import sys
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates more classes than the default cache size of 100, and later loads reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders and per-column call site capture only add query startup overhead.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Captured pages are small files, and snapshots compress so well that even a small file is
    # worth splitting. The default open cost is 4 MB per file.
    "spark.sql.files.openCostInBytes": "256k",
}
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SETTINGS_LOCK = threading.Lock()
# Stack of values overridden by active steps, per session and key. The first is the original value.
_original_settings: dict[tuple[SparkSession, str], list[str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("forecourt")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about 4 MB, unless a size is already configured.

    A Python worker holds two batches, each up to 64 MB by default. Spark reads this setting only at
    execution time, so it cannot be set and then restored around a lazily evaluated result.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, "4m")


@contextmanager
def step_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` for a step. If steps overlap, the last to exit restores the originals."""
    with _SETTINGS_LOCK:
        for key, value in settings.items():
            _original_settings.setdefault((spark, key), []).append(
                spark.conf.get(key, None)
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in settings:
                if (previous := _original_settings[spark, key].pop()) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous)
                if not _original_settings[spark, key]:
                    del _original_settings[spark, key]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, so no write is left running.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
