"""Session helpers: a tuned SparkSession for local runs, and shared working folders.

Checkpoints go to the folder named by the ``spark.checkpoint.dir`` setting of the
session; outputs of the registered jobs go to ``spark.custpulse.outputDir`` or, when
that is unset, to a sub-folder of the checkpoint folder. Only a session with a local
master (one machine) falls back to a fresh temporary folder when nothing is set; on a
cluster an unset checkpoint folder is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.custpulse.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings that matter for the jobs at any scale: adaptive execution re-plans joins
# and shuffles from runtime sizes and splits skewed partitions; timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Streaming state (seen ids, running summaries) lives in RocksDB on local disk with
    # changelog checkpoints, instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows of the state would take a look-up before each write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(master: str | None = None, app_name: str = "custpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def keep_state_on_disk(spark: SparkSession) -> None:
    """Use the recommended store for the state of streams started from now on."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.streaming.stateStore."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the cluster.

    Reads ``spark.checkpoint.dir`` from the session (or the folder already set on the
    SparkContext) and makes sure the SparkContext uses it. Raises when none is set,
    because a reliable checkpoint needs storage every executor can reach.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getConf().get(CHECKPOINT_DIR_CONF)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # The context appends a unique sub-folder; its parent is the configured root.
        return current.rstrip("/").rsplit("/", 1)[0]
    if sc.master.startswith("local"):
        # A single-machine session (tests, local runs) may use a local folder.
        folder = tempfile.mkdtemp(prefix="custpulse-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set: configure a folder on shared storage "
        "(HDFS, object store or a shared mount) before running custpulse jobs")


def output_root(spark: SparkSession) -> str:
    """Root folder for files and tables that the registered jobs write."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/custpulse-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`output_root`."""
    return "/".join([output_root(spark), *parts])


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the output root for one run of a job."""
    return output_path(spark, "runs", f"{purpose}-{uuid.uuid4().hex[:12]}")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows more than once (row
    numbering, read-then-write of one table). Survives the loss of executors,
    unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read back.

    For results that several later steps read: these see the same rows, scan only the
    columns they use and survive the loss of executors. The folder's clean-up policy
    removes old runs."""
    path = f"{checkpoint_root(df.sparkSession)}/staged/{purpose}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_small_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write ``data`` to the new file ``path`` without a Spark job; readers see it whole or
    not at all."""
    folder, _, name = path.rpartition("/")
    jvm = spark.sparkContext._jvm
    target, draft = (jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}") for n in (name, f".{name}.draft"))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(draft, False)
    out.write(bytearray(data))
    out.close()
    if not fs.rename(draft, target):
        raise OSError(f"could not write {path}")


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename the folder ``source`` to ``target``, which must not exist yet. On HDFS this is
    one atomic step, whatever the folder's size."""
    jvm = spark.sparkContext._jvm
    old, new = (jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    fs = new.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def dataset_tag(data_dir: str) -> str:
    """A short, stable folder name for the tables read from ``data_dir``."""
    import hashlib
    import os
    clean = data_dir.rstrip("/")
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:8]
    return f"{os.path.basename(clean) or 'data'}-{digest}"
