"""SparkSession setup and helpers for running jobs in an externally managed session."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from shiftcost.sources.files import disable_local_checksums

# These do not affect results. They make skewed joins, retries and planning cheaper or safer.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when the employee side is small enough, to avoid sorting all shifts.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Tune GC for throughput rather than short pauses. Without its native library, Hadoop spawns a
# process for every local file it creates; vfork makes that cheaper on Linux.
_JAVA_OPTIONS = "-XX:+UseParallelGC -XX:MetaspaceSize=512m -Xms2g -Xmn600m"
if sys.platform == "linux":
    _JAVA_OPTIONS += (
        " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
    )

# Opening and listing files is cheap in local mode.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": _JAVA_OPTIONS,
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    config = {"spark.app.name": "shiftcost", **RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.config(map=config).getOrCreate()


def local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session for tests and small datasets. ``memory`` must be at least 2 GB."""
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    spark = build_session({**LOCAL_SETTINGS, **resource_settings, **(settings or {})})
    disable_local_checksums(spark)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before this returns or raises, so a retry never races an in-flight write.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
