"""Session helpers: a sensibly configured SparkSession and shared scratch space.

Jobs that write intermediate tables (checkpoints, landed fetch results, stream
state) put them under the folder named by ``spark.checkpoint.dir``. On a cluster
that setting must point at shared storage (HDFS, S3, ...); the library never
falls back to a machine-local folder by itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution re-plans joins once the
# sizes of aggregated sides are known (broadcasting small ones, splitting
# skewed partitions), and UTC keeps date arithmetic independent of the host.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Starting points for a large cluster (tens of terabytes of sales). Shuffles
# start with many partitions and adaptive execution coalesces them to about
# the advisory size, so small aggregates do not run thousands of empty tasks.
# Skewed join partitions above the threshold are split. Decommissioning
# migrates shuffle blocks off executors that are going away, so losing one
# does not recompute whole stages.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "32768",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.decommission.enabled": "true",
    "spark.storage.decommission.enabled": "true",
    "spark.storage.decommission.shuffleBlocks.enabled": "true",
    "spark.storage.decommission.rddBlocks.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "salesmart",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
    cluster: bool = False,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's default settings.

    ``cluster`` adds :data:`CLUSTER_CONF`. ``checkpoint_dir`` is only applied
    when the cluster has not named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not current_checkpoint_dir(spark):
        set_checkpoint_dir(spark, checkpoint_dir)
    return spark


def current_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def set_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Name a checkpoint folder for a session that has none (tests, local runs).

    ``spark.checkpoint.dir`` itself is fixed when the application starts, so
    the folder is set on the running context.
    """
    spark.sparkContext.setCheckpointDir(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, naming a temporary one only in local mode.

    On a cluster an unset ``spark.checkpoint.dir`` is an error: a folder on
    one machine is not visible to the executors of another.
    """
    base = current_checkpoint_dir(spark)
    if base:
        return base
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        import tempfile

        set_checkpoint_dir(spark, tempfile.mkdtemp(prefix="salesmart-checkpoints-"))
        return current_checkpoint_dir(spark)
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set; name a shared folder for intermediate tables")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint directory for one job's output.

    The folder is left in place: DataFrames returned by a job read from it.
    """
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/salesmart/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    Cuts the lineage like a checkpoint, takes less space, and lets Spark choose
    later joins from the size of the files.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
