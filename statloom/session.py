"""SparkSession setup for the CLI and scripts. The library also works with any other session."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.checkpoint.compress": "true",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods longer than this, so Spark should generate shorter ones instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Python tasks start faster over Unix sockets than TCP. Local only: a cluster's temp path can be too long for a socket.
_LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    defaults = DEFAULT_SETTINGS | (
        _LOCAL_SETTINGS
        if sys.platform == "linux" and "local[" in (master or "")
        else {}
    )
    builder = SparkSession.builder.appName("statloom").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
