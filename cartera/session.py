"""SparkSession setup for the CLI. The jobs themselves run on any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A streaming micro-batch uses more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JVM case mappings match ICU for Spanish letters and avoid ICU's multi-second startup.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    app_name: str = "cartera", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and catalog come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
