"""SparkSession setup for the CLI and temporary config overrides. Library code works with any session."""

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression takes longer than planning a short job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Multi-step jobs overflow the default codegen cache of 100 classes, which causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A loopback TCP connection to a Python worker can deadlock when large blocks fill its buffers in both directions.
    "spark.python.unix.domain.socket.enabled": "true",
}

# For each overridden (session, config key): the original value, followed by the value of each active override.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_overrides_lock = threading.Lock()


def get_session(
    app_name: str = "matrixframe", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. Master, memory and shared directory come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_CONF, **(settings or {})})
        .getOrCreate()
    )


def get_child_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a clone of ``spark`` with ``settings`` applied, so tuning one step does not affect concurrent queries."""
    return _clone_session(spark, frozenset({**spark.conf.getAll, **settings}.items()))


@lru_cache(maxsize=16)
def _clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    child_session = spark.newSession()
    for key, value in settings - child_session.conf.getAll.items():
        child_session.conf.set(key, value)
    return child_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind ``df`` so that it is planned and executed by ``spark``, a session in the same application."""
    if df.sparkSession is spark:
        return df
    view_name = f"matrixframe_{uuid.uuid4().hex}"
    # Add a no-op filter, because dropping a view created directly on the DataFrame would also uncache it.
    df.where("true").createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. The originals are restored even if contexts overlap across threads."""
    with ExitStack() as stack:
        for key, value in settings.items():
            with _conf_overrides_lock:
                previous_value = spark.conf.get(key, None)
                spark.conf.set(key, value)
                _conf_overrides.setdefault((spark, key), [previous_value]).append(value)
            stack.callback(_remove_conf_override, spark, key, value)
        yield


def _remove_conf_override(spark: SparkSession, key: str, value: str) -> None:
    with _conf_overrides_lock:
        values = _conf_overrides[spark, key]
        del values[values.index(value, 1)]
        if len(values) == 1:
            del _conf_overrides[spark, key]
        if values[-1] is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, values[-1])
