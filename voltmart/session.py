"""SparkSession setup with defaults tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Long-running streams checkpoint every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat the same plans; keeping generated code cached also preserves its JIT optimizations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders slow down every compilation, and only one session runs here.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "voltmart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit is used."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
