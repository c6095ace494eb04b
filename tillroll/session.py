"""Session construction and lineage helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: adaptive execution (partition coalescing,
# skew-join splitting, runtime broadcast conversion), UTC dates and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tillroll",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's default settings.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` so one shuffle partition holds roughly
    100-200 MB of the largest shuffle.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any.

    The folder is also registered with the SparkContext so that
    ``DataFrame.checkpoint`` writes there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        return None
    jsc = spark.sparkContext._jsc.sc()
    if jsc.getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage for the consumers that follow.

    With a shared checkpoint folder configured the rows are written there
    (reliable checkpoint: survives the loss of any executor without
    recomputation).  Without one, the rows are persisted to memory and
    disk, and a lost block is recomputed from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        # Persist first: writing a checkpoint otherwise computes the plan a
        # second time.  The cache is released once the files are written.
        cached = df.persist()
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    return df.persist()
