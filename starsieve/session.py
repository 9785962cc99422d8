"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession


def build_session(app_name: str = "starsieve") -> SparkSession:
    """Get or create a session, leaving the master, memory and parallelism settings to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
