"""Per-worker caching of objects that are expensive to transfer or construct."""

from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class WorkerSingleton:
    """Lazily calls `build` once per Python worker and caches the result across tasks.

    `build` is broadcast together with its code, so executors need not have this package installed.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], Any]):
        self._shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Any:
        """Return the current worker's instance, building it on first use."""
        state = self._shared.value
        if "value" not in state:
            state["value"] = cloudpickle.loads(state["build"])()
        return state["value"]
