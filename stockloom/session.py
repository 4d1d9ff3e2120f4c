"""Recommended SparkSession setup. Jobs also run in any other session, regardless of its config."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Checkpoints hold one job's intermediate data; let Spark clean them up once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Optimize skewed joins even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The daily job alone generates more classes than the default codegen cache limit of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders recompile generated code for each session and slow compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Checkpoint reads and writes use this serializer, and Java serialization is slow.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. The cluster supplies master, sizing and ``spark.checkpoint.dir``."""
    conf = RECOMMENDED_SETTINGS | dict(settings or {})
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
