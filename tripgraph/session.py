"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tripgraph", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``conf`` holds extra Spark settings by their full keys, passed as
    ``build_session(master, **{"spark.sql.shuffle.partitions": "64"})``; they
    override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. When it is unset and Spark runs in
    local mode, a fresh local folder is used and registered; on a cluster an
    unset folder is an error, because executors cannot share a local path.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if configured:
        root = configured
    elif sc.master.startswith("local") and sc.getCheckpointDir():
        root = sc.getCheckpointDir()
    elif sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tripgraph-work-")
    else:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder all executors share"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared work folder for one run's outputs."""
    return f"{checkpoint_root(spark)}/tripgraph/{label}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, label: str) -> str:
    """The folder under the shared work folder that holds the newest output of one job."""
    return f"{checkpoint_root(spark)}/tripgraph/outputs/{label}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and drop its lineage.

    Reliable checkpoints survive the loss of executors, unlike local
    checkpoints, which keep blocks only on the executor that made them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str, reader: SparkSession | None = None) -> DataFrame:
    """``df`` written to the shared work folder and read back, by another session if ``reader`` is given.

    Like a reliable checkpoint this cuts the lineage and survives lost executors.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)
