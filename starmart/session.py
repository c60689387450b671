"""Session construction and lineage helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package relies on.  Adaptive execution re-plans joins from measured
# stage sizes (a small side becomes a broadcast only once its real size is known) and splits skewed
# shuffle partitions, which matters because one country code can carry a large share of all rows.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "starmart",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session without one gets a
    fresh private folder, so that jobs run the same way in development.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="starmart-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()
    return None


def _shared_folder(spark: SparkSession) -> str:
    folder = checkpoint_dir(spark)
    if folder is None:
        raise ValueError("no spark.checkpoint.dir is set; name a folder that all executors share")
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    A reliable checkpoint survives the loss of executors, unlike cached blocks.  A cluster that names no
    shared folder is an error: a plan that runs twice may order equal rows differently.
    """
    _shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new folder for tables a job writes when the caller names no location.

    It lives beside the checkpoints, so on a cluster it is on shared storage.
    """
    base = _shared_folder(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        import uuid
        return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=base)


def spread(df: DataFrame) -> DataFrame:
    """Give a small input at least one partition per core.

    A large input already arrives in many file splits and is returned unchanged; a few small
    files of heavy text (parsing JSON is the expensive step) would otherwise run on a few cores.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself, through the file system that holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def materialize(df: DataFrame, name: str = "table", made: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Like :func:`cut_lineage` this ends the lineage and survives executor loss, but the copy is
    columnar: later scans read only the columns they use (a wide text column costs nothing to
    the queries that do not select it), and filters on it are pushed into the scan.  The new folder
    is added to ``made``, so that the caller can delete it once nothing reads it any more.
    """
    base = _shared_folder(df.sparkSession)
    import uuid
    path = f"{base.rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
