"""Spark session configuration tuned for these jobs. Other sessions also work, but are slower."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONF = {
    # A feature plan generates dozens of small classes that most jobs share. Classes evicted from
    # the default 100-entry codegen cache must be recompiled and go through JIT warm-up again.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # The codegen cache is per class loader. Without isolation, streaming queries share the loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Python workers reuse freed memory instead of allocating each NumPy array from the OS.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(64 << 20),
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "quotemill") -> SparkSession.Builder:
    """Return a session builder configured with ``SPARK_CONF``.

    Master, memory and partition settings are left to the deployment.
    """
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
