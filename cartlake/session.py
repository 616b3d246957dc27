"""Spark session setup and utilities. Library functions work with any session, not only those built here."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# The default encoding, INT96, has no statistics, which prevents file skipping on timestamp filters.
TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **TIMESTAMP_PUSHDOWN_SETTINGS,
    # Avoid recompilation: streaming and iterative jobs reuse more plans than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Settings a table format's connector needs besides being on the classpath. They cannot be set on a running session.
FORMAT_SETTINGS = {
    "delta": {
        "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
        "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
    },
}

# Maps (session, setting) to the original value followed by each active override, oldest first.
_ACTIVE_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_SETTINGS_LOCK = Lock()


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. The master and resources come from `spark-submit`."""
    builder = SparkSession.builder.appName(name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit. Contexts may overlap across threads."""
    token, overridden = object(), []
    try:
        with _SETTINGS_LOCK:
            for name, value in settings.items():
                previous = spark.conf.get(name, None)
                spark.conf.set(name, value)
                _ACTIVE_OVERRIDES.setdefault((spark, name), {None: previous})[
                    token
                ] = value
                overridden.append(name)
        yield
    finally:
        with _SETTINGS_LOCK:
            for name in overridden:
                del _ACTIVE_OVERRIDES[spark, name][token]
                *earlier_values, value = _ACTIVE_OVERRIDES[spark, name].values()
                if not earlier_values:
                    del _ACTIVE_OVERRIDES[spark, name]
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
