"""SparkSession factory with recommended defaults. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative algorithms and refreshes checkpoint often, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A dashboard refresh generates more classes than the default 100-entry cache retains between batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM's Unicode case mappings are faster than ICU's and have no startup cost. They depend on
    # the JVM locale, so re-enable ICU if the locale is Turkish, Azeri or Lithuanian.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Capturing the Python call site for every expression doubles the time to build a text-processing plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "talkgauge",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
