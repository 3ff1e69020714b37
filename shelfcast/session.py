"""SparkSession creation and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_DEFAULT_OPTIONS = {
    # Recording a Python call site for every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Merges and streams reuse more generated classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own JARs. With a class loader per session, a streaming query would
    # recompile its generated code on every start.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Active overrides per session and option, newest first, followed by the original value.
_OPTION_VALUES: dict[tuple[SparkSession, str], list[str | None]] = {}
_OPTIONS_LOCK = Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session for running jobs. Leave ``master`` unset under ``spark-submit``.

    No job depends on the session's time zone or ANSI mode, so any other session works too.
    """
    builder = SparkSession.builder.appName("shelfcast")
    builder = builder.config(map={**_DEFAULT_OPTIONS, **(options or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single process)."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_option(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a SQL option for the duration of a ``with`` block, then restore it.

    Blocks may overlap across threads; the original value is restored when the last one exits.
    """
    with _OPTIONS_LOCK:
        values = _OPTION_VALUES.setdefault((spark, name), [spark.conf.get(name, None)])
        spark.conf.set(name, value)
        values.insert(0, value)
    try:
        yield
    finally:
        with _OPTIONS_LOCK:
            values.remove(value)
            if len(values) == 1:
                del _OPTION_VALUES[spark, name]
            if values[0] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, values[0])
