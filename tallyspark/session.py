"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "tallyspark", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session configured the way the jobs expect a cluster session to be.

    Adaptive execution is on (partition coalescing, skew-join splitting), the UI is off,
    timestamps stay wall-clock (``timestamp_ntz``) and the shuffle width matches the cores.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder where jobs keep stores, checkpoints and quarantine tables.

    It is the cluster's ``spark.checkpoint.dir`` (a static setting, given when the session
    is built), read through the session so Spark Connect sessions work too. Only a
    local-mode session without one gets a fresh folder of its own; on a cluster an unset
    setting is an error, because a machine-local folder would not be seen by executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a Spark Connect session: the server owns the checkpoint folder
    if sc is None:
        if not configured:
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
        return configured.rstrip("/")
    if not configured:
        configured = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyspark-"))
        configured = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input folder, under the shared folder.

    The folder is tagged with the library version, so stores written under other rules
    are never picked up again. Paths with a scheme are taken as they are.
    """
    import hashlib

    from tallyspark import __version__

    source = source.rstrip("/") if re.match(r"[A-Za-z][\w+.-]*:", source) else os.path.abspath(source)
    tag = hashlib.sha1(f"{source}|{__version__}".encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/{job}/{tag}"


def materialize(df):
    """Cut ``df``'s lineage: write it once to the shared folder and read that copy.

    Used where one result feeds several steps, or where a recomputation could differ (a
    re-sampled range partitioning), and where losing an executor should not redo the
    work before it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
