"""Python worker utilities: Arrow batch size limits and per-worker caching of objects that are expensive to build."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from gaugebook.settings import limit_arrow_batches

__all__ = ["MAX_ARGUMENT_BYTES", "PerWorker", "limit_arrow_batches"]

MAX_ARGUMENT_BYTES = 64 * 2**20


class PerWorker:
    """Broadcast a file's bytes and lazily build an object from them once per worker.

    Any mutable state in the object must be only a cache: it is lost with the worker, and the next worker rebuilds it.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[[bytes], object], source: bytes
    ):
        if len(source) > MAX_ARGUMENT_BYTES:
            raise ValueError(f"{len(source)} bytes are too many to broadcast")
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self):
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]
