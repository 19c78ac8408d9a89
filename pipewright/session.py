"""Session helpers: building a session, the shared checkpoint folder, job output folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "pipewright", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, Arrow, no UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Cached tables get partitions sized to their data, as any other adaptive plan does.
        .config("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, the same for every session; else this session's own."""
    return spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``; it is used as given. Only a
    local session without that setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="pipewright-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` beside the checkpoints."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "jobs", job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Reliable checkpoint: materialise ``df`` in the shared checkpoint folder.

    With ``eager=False`` the files are written right after the first action on the result,
    so that action's own job does the computing.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def stored(table: DataFrame) -> DataFrame:
    """``table``, written once to the session's shared checkpoint folder and read back.

    The copy outlives lost executors, has no lineage or inherited constraints for later
    plans to carry, and a known size, by which Spark chooses between kinds of joins. Unlike
    a fresh aggregate, it lets adaptive execution split a join's skewed keys.
    """
    path = work_dir(table.sparkSession, "tables")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
