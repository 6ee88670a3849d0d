"""SparkSession configuration for the CLI."""

import socket
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even when the join is followed by an aggregation on the join key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site adds milliseconds of overhead to every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix socket paths are limited to about 100 bytes, of which Spark's file name uses 43.
_MAX_SOCKET_DIR_LENGTH = 55


def _local_worker_settings() -> dict[str, str]:
    """Return Python worker Unix socket settings if supported, saving ~40 ms per task over TCP."""
    socket_dir = tempfile.gettempdir()
    if (
        not hasattr(socket, "AF_UNIX")
        or len(socket_dir.encode()) > _MAX_SOCKET_DIR_LENGTH
    ):
        return {}
    return {
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": socket_dir,
    }


def build_session(
    app_name: str = "hamsieve",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession, deferring to `spark-submit` if `master` is not set.

    Results do not depend on these settings, so any other session can be used as well.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.partition("[")[0] == "local":
            builder = builder.config(map=_local_worker_settings())
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
