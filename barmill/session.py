"""Spark session defaults and the settings that operators use to size shuffles and broadcasts."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

BROADCAST_LIMIT = "spark.barmill.maxBroadcastBytes"

# Capturing the Python call site of every column expression slows down query plan construction.
_STARTUP_CONFIG = {"spark.python.sql.dataFrameDebugging.enabled": "false"}
# Parsing a batch of CSV objects or strings uses several times its size in off-heap memory.
_DEFAULT_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "2MB"}


def get_spark(
    app_name: str = "barmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and credentials come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_CONFIG | dict(settings or {})
    )
    spark = builder.getOrCreate()
    for key, value in get_missing_defaults(spark).items():
        spark.conf.set(key, value)
    return spark


def get_missing_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the library defaults for config keys that are not set in the session."""
    return {
        key: value
        for key, value in _DEFAULT_CONFIG.items()
        if spark.conf.get(key, None) is None
    }


def use_library_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply :func:`get_missing_defaults` to any session for actions run inside a ``with`` block."""
    return session_settings(spark, get_missing_defaults(spark))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold for the library's joins, in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT, str(64 * 2**20)))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
