"""Reading raw tables and writing job outputs.

Raw tables are Parquet files named after the table inside a folder. Job
outputs go to a workspace folder taken from the session's
``spark.checkpoint.dir`` setting, which on a cluster names shared storage.
Each run writes into a fresh run folder, so reruns never append to earlier
output and nothing written by another run is ever removed.
"""

from __future__ import annotations

import json
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from starling.sources.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints.

    Uses ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a private temporary folder (as in tests); a cluster session
    without it is an error, since executors cannot share a machine-local path.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        base = tempfile.mkdtemp(prefix="starling-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, honouring an existing setting."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(workspace_root(spark) + "/checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the workspace."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{workspace_root(spark)}/starling/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet into ``path``, a folder this run created."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_json_record(spark: SparkSession, path: str, record: dict) -> str:
    """Store a small dict (job parameters) as a one-line JSON table."""
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(path)
    return path


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path`` (empty if absent)."""
    fs, hadoop_path = _fs_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def complete_folders(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """Sorted names of the folders in ``parent`` that start with ``prefix`` and were written to the end."""
    fs, marks = _fs_path(spark, f"{parent}/{prefix}*/_SUCCESS")
    return sorted(status.getPath().getParent().getName() for status in fs.globStatus(marks) or [])


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file pattern for streaming a raw table, be it one file or a folder of files."""
    path = table_path(root, name)
    fs, hadoop_path = _fs_path(spark, path)
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory():
        return path, "*.parquet"
    return root, f"{name}.parquet"
