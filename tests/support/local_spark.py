"""Local SparkSession for the test suite."""

from __future__ import annotations

from pyspark.sql import SparkSession

from coilcast.session import build_session

# Tests run many small plans once each, so the optimising JIT compiler is not worth its overhead.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def build_local_session(checkpoint_dir: str) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            # Use a zone with DST to expose arithmetic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session
