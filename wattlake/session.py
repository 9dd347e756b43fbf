"""Session helpers: a sensible local session and the shared scratch folder."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Intermediate tables of this process and the folders written for them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_session(app_name: str = "wattlake", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session, or build one with the settings the jobs expect.

    On a cluster the session is normally created by the launcher and this just
    returns it.  The settings below matter when a session is built here:
    ANSI mode stays on, timestamps are UTC, adaptive execution re-plans joins
    and coalesces small shuffles, and skewed joins are split at run time.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  When neither is set, a folder under the SQL warehouse directory
    is used, which is shared storage on a cluster, and it is registered as the
    checkpoint folder so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_wattlake_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint but computes the plan a
    single time, and the re-read table carries file sizes that let adaptive
    execution choose broadcast joins for small results.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[stored] = path
    return stored


def discard(*tables: DataFrame) -> None:
    """Delete the folders of tables that :func:`materialize` returned and that nothing will read any more."""
    for table in tables:
        jvm, path = table.sparkSession._jvm, _written.pop(table)
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished queries now.

    Spark deletes them once the driver's JVM has collected the queries.  A
    driver with much memory and little to do collects rarely, and all steps of
    a long job would keep their files on the executors' disks until its end.
    The latest query's files go with the first call after another query.
    """
    spark.sparkContext._jvm.System.gc()
