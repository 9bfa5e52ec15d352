"""Session settings and the shared work folder.

Jobs that cut lineage (iterative loops) or write tables use the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared storage;
only a local-mode session without it gets a private scratch folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "kestrel", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a private one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the checkpoint folder, for tables a job maintains."""
    return "/".join([checkpoint_root(spark), "kestrel", *parts])


def output_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A stable path for a table a job keeps for the source tables in ``tables_dir``.

    Each source folder gets its own namespace, so a merge history or a rerun
    over one source never answers for another.
    """
    source = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return work_path(spark, f"source={key}", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the checkpoint folder."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created under the checkpoint folder, and nothing else."""
    root = checkpoint_root(spark)
    if not path.startswith(root + "/"):
        raise ValueError(f"{path} is not under the checkpoint folder {root}")
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and read it back.

    Like a checkpoint this cuts the lineage. Later steps read only the columns that they use, and Spark knows the size.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
