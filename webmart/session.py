"""SparkSession configuration for the jobs in this package."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _local_mode_settings(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # Local files are cheap to open and list, so use small splits and list on the driver.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.sql.hive.gatherFastStats": "false",
    }


def build_session(
    local_cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession in local mode if ``local_cores`` is set, else defer to spark-submit."""
    local_settings = _local_mode_settings(local_cores) if local_cores else {}
    settings = {**SETTINGS, **local_settings, **(overrides or {})}
    return SparkSession.builder.appName("webmart").config(map=settings).getOrCreate()
