"""Where jobs keep the tables they write and the checkpoints they cut.

Jobs that store tables (exports, incremental state, stream state) or cut
lineage with ``DataFrame.checkpoint`` need a folder every executor can reach.
It is read from the session: the SparkContext's checkpoint folder, else the
``spark.checkpoint.dir`` setting. Only when neither is set does a job choose
one itself, under the session's warehouse folder (the place the cluster
keeps its tables), and it says so in a warning. Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from its settings when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_checkpoints"
        log.warning("spark.checkpoint.dir is not set; checkpointing under %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    return ensure_checkpoint_dir(spark).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/fraudlens-runs/{name}-{uuid.uuid4().hex[:12]}"


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that match ``pattern`` and hold a completely written table."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return [f.getPath().getParent().toString() for f in found or []]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new run folder and read it back.

    Several later steps can then read it without computing it again, each only the
    columns it needs, and a lost executor costs only the tasks of the current step.
    Random ids take up most of such tables, which zstd packs far smaller than the default.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
