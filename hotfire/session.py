"""SparkSession setup and configurable size limits for the operators."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.hotfire.maxGroupRows"
MAX_TASK_ROWS = "spark.hotfire.maxTaskRows"
MAX_BROADCAST_ROWS = "spark.hotfire.maxBroadcastRows"
MAX_MODEL_TERMS = "spark.hotfire.maxModelTerms"
MAX_MOMENT_GROUPS = "spark.hotfire.maxMomentGroups"

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(
    app_name: str = "hotfire", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a SparkSession with ``settings``, falling back to the cluster config and then the recommended defaults."""
    user_conf = SparkConf().setAll(list((settings or {}).items()))
    # The cluster config is available only after the JVM has started.
    SparkContext._ensure_initialized(conf=user_conf)
    conf = SparkConf().setAll(user_conf.getAll())
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


@contextmanager
def temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows of one run or group that a single task may hold; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "131072"))


def max_task_rows(spark: SparkSession) -> int:
    """Return the approximate limit on readings, across all runs, that a single task may sort and aggregate."""
    return int(spark.conf.get(MAX_TASK_ROWS, "262144"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a side table."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "50000"))


def max_model_terms(spark: SparkSession) -> int:
    """Return the maximum total number of terms across the linear models scored in one pass."""
    return int(spark.conf.get(MAX_MODEL_TERMS, "20000"))


def max_moment_groups(spark: SparkSession) -> int:
    """Return the maximum number of groups (e.g. folds or units) whose moment matrices may be collected."""
    return int(spark.conf.get(MAX_MOMENT_GROUPS, "2000"))
