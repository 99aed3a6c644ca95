"""Spark session setup for the CLI. The library also runs in any other session."""

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows planning severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Page JSON may have duplicate keys; the last value is kept. Spark only supports this per session.
PAGE_DECODING_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

SQL_DEFAULTS = {
    **PAGE_DECODING_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # One city or URL can be a third of a table, so handling the skew is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listings and pages compress so well that even a small file is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Sketches for a few thousand locations fit in memory; by default Spark falls back to
    # sort-based aggregation beyond 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults; entries in ``settings`` take precedence."""
    builder = SparkSession.builder.appName("flatlens").config(map=STARTUP_SETTINGS)
    builder = builder.config(map=settings or {})
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_if_unset(spark, SQL_DEFAULTS)
    return spark


def set_if_unset(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply defaults for keys not already set by the cluster or user, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def require_settings(
    spark: SparkSession, required: dict[str, str], purpose: str
) -> None:
    """Raise ``RuntimeError`` on a settings mismatch that would silently change the result."""
    for key, value in required.items():
        if spark.conf.get(key).lower() != value:
            raise RuntimeError(f"{purpose} needs the session setting {key}={value}")
