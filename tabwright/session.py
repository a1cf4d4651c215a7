"""Session helpers: a local session for tests and a shared work folder for jobs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tabwright") -> SparkSession:
    """A local session with adaptive execution on, UTC time and no web UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). In local
    mode, when it is unset, a fresh folder under the system temp dir is created
    and registered, so tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        configured = tempfile.mkdtemp(prefix="tabwright-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A stable per-job folder beside the checkpoint folder, for outputs that reruns reuse.

    The folder is keyed by job name only, so saved models and written tables are
    found again by a rerun in the same application or a later one sharing the
    same ``spark.checkpoint.dir``.
    """
    root = spark.conf.get("tabwright.work.dir", None)
    if not root:
        root = checkpoint_root(spark)
        if "://" not in root:
            root = root.split(":", 1)[-1] if root.startswith("file:") else root
            root = os.path.join(os.path.dirname(root.rstrip("/")) or root, "tabwright-work")
        else:
            root = root.rsplit("/", 1)[0] + "/tabwright-work"
        spark.conf.set("tabwright.work.dir", root)
    return f"{root.rstrip('/')}/{job}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The work folder of ``job`` for one state of an input folder.

    Reruns over the same files find their outputs again; files of other sizes or times lead to another folder.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(source).select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")))
    digest = hashlib.sha256(f"{source.rstrip('/')}:{files.agg(F.sum('file')).first()[0]}".encode()).hexdigest()[:12]
    return f"{work_dir(spark, job)}/{digest}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, never-used folder for one run of a job (streams, scratch tables)."""
    return f"{work_dir(spark, job)}/run-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and return the written table.

    This cuts the lineage, survives lost executors, and gives later joins the
    table's real size to plan with.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
