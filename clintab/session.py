"""Session helpers: a tuned local session and the shared scratch folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(
    app_name: str = "clintab", cores: str = "*", shuffle_partitions: int = 8
) -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    On a cluster, build the session with the cluster's own settings instead;
    nothing in the library depends on these values.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A sibling of ``spark`` with the same settings that tells names apart by case.

    A table with columns such as n and N can only be written by such a session;
    the caller's own session stays as it is.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.caseSensitive", "true")
    return own


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder, since
    there every task runs on this machine; a cluster session must name one.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    path = spark.conf.get(CHECKPOINT_CONF, None) or (sc.getCheckpointDir() if sc else None)
    if not path:
        master = sc.master if sc else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="clintab-")
        try:
            spark.conf.set(CHECKPOINT_CONF, path)
        except Exception:
            pass
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the scratch folder for one run of a job."""
    import uuid

    return f"{scratch_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
