"""SparkSession defaults and the configuration that controls how operators handle large inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

BROADCAST_BYTES_CONF = "spark.titlekit.broadcastBytes"
BROADCAST_ROWS_CONF = "spark.titlekit.broadcastRows"
HOT_KEY_ROWS_CONF = "spark.titlekit.hotKeyRows"

_DEFAULT_LIMITS = {
    BROADCAST_BYTES_CONF: 16 << 20,
    BROADCAST_ROWS_CONF: 1_000_000,
    HOT_KEY_ROWS_CONF: 100_000,
}

_ROWS_PER_TASK = 20_000

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str = "titlekit", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults, overridden by ``conf``. Any other classic session also works."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_DEFAULTS, **(conf or {})})
        .getOrCreate()
    )


def limit(spark: SparkSession, conf_key: str) -> int:
    """Return the session's value for a ``spark.titlekit.*`` limit, or its default."""
    return int(spark.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which is also the maximum useful number of splits for a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks for ``row_count`` rows: at least the default parallelism, capped at the shuffle partitions."""
    return min(
        max(spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK),
        shuffle_partitions(spark),
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently to make use of idle task slots."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
