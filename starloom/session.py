"""SparkSession setup and the session settings used by the library."""

import os
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import SparkSession

LOAD_TIME_SETTING = "spark.starloom.loadTime"
LOAD_TIME_ENV_VAR = "STARLOOM_LOAD_TIME"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Performance and scalability tuning only; none of these settings affects results.
SQL_SETTINGS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when all dimension partitions are within this size, to avoid sorting the order lines.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state covers every customer and distinct line, so it must not be limited by executor heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Order lines compress to about ten bytes each, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Use concurrent writers for up to ten years of monthly partitions. Beyond that, a task falls back to sorting.
    OPEN_FILES_SETTING: "128",
}
# Static settings, which must be set before Spark starts.
STARTUP_SETTINGS = {
    # A refresh has more codegen stages than the default cache holds, and many are shared between layers.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Jobs run unattended and open no ports of their own; loads persist their timings instead.
    "spark.ui.enabled": "false",
    # Recording the Python call site of every Column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_default_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings, overridden by `settings`. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return with_recommended_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def with_recommended_settings(spark: SparkSession) -> SparkSession:
    """Apply `SQL_SETTINGS` as defaults, without overriding values set by the cluster or the caller."""
    for name, value in SQL_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily apply a default value if the setting is unset. Use only for settings that don't affect results.

    If contexts overlap across threads, the value stays set until the last one exits.
    """
    key = (spark, name)
    with _default_lock:
        if was_unset := spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
        if is_default := was_unset or key in _default_ref_counts:
            _default_ref_counts[key] += 1
    try:
        yield
    finally:
        if is_default:
            with _default_lock:
                _default_ref_counts[key] -= 1
                if not _default_ref_counts[key]:
                    del _default_ref_counts[key]
                    spark.conf.unset(name)


def load_time(spark: SparkSession) -> datetime:
    """Return the load time, used to timestamp cleaned rows, validate birth dates and compute recency.

    Defaults to the current time. For reproducible reruns, override it with the session setting or the environment
    variable; the session setting takes precedence.
    """
    override = spark.conf.get(LOAD_TIME_SETTING, None) or os.environ.get(
        LOAD_TIME_ENV_VAR
    )
    return datetime.fromisoformat(override) if override else datetime.now()
