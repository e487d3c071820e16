"""Build a Spark session with the project defaults. Every job also runs on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and the shared folder are set via ``spark-submit``."""
    config = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("traitlens").config(map=config).getOrCreate()
