"""Session settings and the shared work folder.

Every job that writes a table, a sink or a streaming checkpoint puts it under
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared storage (HDFS, S3, a network mount) so that a lost executor or a
restarted driver finds the same files.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

# Settings every job in this library relies on.
#  - UTC session time so that rendering and parsing of timestamps is stable;
#    the library itself floors times with epoch arithmetic and does not depend
#    on it.
#  - Adaptive execution: coalesces small shuffle partitions, splits skewed join
#    partitions and turns joins with a small measured side into broadcasts.
#    The runtime broadcast limit is raised to 64 MB so that per-second summary
#    tables (one row per second of the time span, tens of MB over a month)
#    are broadcast rather than shuffling the rows they label; the limit is
#    checked against the measured size, and larger sides fall back to a
#    shuffle join.
#  - RocksDB state store, which transformWithState requires and which keeps
#    large keyed state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_conf(input_bytes: int, executor_cores: int, executors: int) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on a cluster.

    Shuffle partitions start at about one per 128 MB of input (at least two
    per core) and adaptive execution coalesces them towards 256 MB after each
    stage; scan splits are 256 MB. A 100 TB input on 1,000 executors of 8
    cores thus starts at about 800,000 shuffle partitions, and a stage that
    shuffles only partial aggregates ends up with far fewer after coalescing.
    """
    cores = executor_cores * executors
    partitions = max(2 * cores, input_bytes // (128 * 1024 * 1024))
    return {
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "ledgerflow",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``checkpoint_dir`` is applied only when the cluster has not named one.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and checkpoint_root(spark, required=False) is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    ship_package_to_local_workers(spark)
    return spark


def ship_package_to_local_workers(spark: SparkSession) -> None:
    """Make this package importable in Python worker processes of a local
    session (pandas functions and stateful processors are pickled by
    reference). On a cluster, ship the package with ``--py-files`` or install
    it on the executors instead; nothing is done there."""
    if not spark.sparkContext.master.startswith("local"):
        return
    flag = "spark.ledgerflow.package.shipped"
    if spark.conf.get(flag, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="ledgerflow-pkg-"), "ledgerflow.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("ledgerflow", os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(archive)
    # Some Python processes (the runner of foreachBatch functions, for one)
    # do not see files added with addPyFile; functions of this package are
    # therefore pickled with their code rather than by module name.
    from pyspark import cloudpickle

    import ledgerflow

    cloudpickle.register_pickle_by_value(ledgerflow)
    spark.conf.set(flag, "true")


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared work folder named by ``spark.checkpoint.dir``.

    Spark may append a random sub-folder when the directory is set at run
    time; the value as configured is preferred, so that a restarted job
    finds the files of the previous run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jsc_dir.isDefined():
            root = os.path.dirname(jsc_dir.get().rstrip("/"))
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for tables, "
            "sinks and streaming checkpoints"
        )
    return root or None


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, e.g. ``work_path(spark, "tables", "x")``."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "ledgerflow", *parts])
