"""Session settings and the shared folder that jobs write to.

Jobs write their outputs (CSV deliverables, staged Parquet, audit logs,
stream checkpoints) under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so staged
tables survive the loss of any executor.  A local session without that
setting gets a fresh folder of its own, which is also registered as the
checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import sys
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHARED_CONF = "roadlog.shared.dir"


def build_session(master: str = "local[*]", app_name: str = "roadlog",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs are written for.

    AQE re-plans joins and coalesces shuffle partitions at run time and
    splits skewed join partitions; the session time zone is pinned to UTC so
    date functions do not depend on the machine.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """Folder for job outputs, read from the session.

    ``spark.checkpoint.dir`` wins.  Without it, a local session (as in
    tests) gets a fresh folder, made once per session and also used for
    checkpoints; any other session fails, since a folder on the driver's
    disk is not shared with executors.
    """
    checkpoint = _conf(spark, CHECKPOINT_CONF)
    if checkpoint:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(checkpoint)
        return checkpoint.rstrip("/")
    value = _conf(spark, SHARED_CONF)
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder on storage that every executor "
                         "can reach; a folder on the driver's disk cannot be shared")
    path = tempfile.mkdtemp(prefix="roadlog-")
    spark.conf.set(SHARED_CONF, path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``.

    Every run writes into its own folder, so no run ever overwrites or
    deletes what another run wrote.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/roadlog/runs/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def log_dir(spark: SparkSession, name: str) -> str:
    """A long-lived folder (an append-only log) that outlives single runs."""
    return f"{shared_dir(spark)}/roadlog/logs/{name}"


def state_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which a merge of the data at ``source`` keeps what it has done.

    It is the same on every run, so that a stopped run is gone on with.
    """
    return f"{shared_dir(spark)}/roadlog/state/{name}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def new_run_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def ship_with_tasks(module_name: str) -> None:
    """Send ``module_name``'s functions and classes to Python workers by value.

    Python code that runs inside tasks (``mapInPandas`` functions, Python
    data sources) is normally pickled by reference, so every worker must be
    able to import this library.  Registering the module for pickling by
    value ships its code with each task instead, so the jobs also run where
    the library is installed on the driver only.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
