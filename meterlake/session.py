"""SparkSession factory with recommended defaults. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # AQE sizes shuffle partitions and output files, and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    # Clean up checkpoints that are no longer referenced; long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Trip timestamps have no time zone. This only sets how load and check times are displayed.
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column operation makes plan building 10x slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run unattended, so the Spark UI is off by default.
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str = "meterlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Master, memory and partitions default to the cluster's config."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
