"""Session helpers: where jobs may write, and the settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``, or else from the checkpoint folder already set on the
    SparkContext. Jobs that write tables, models or stream checkpoints put them below this
    folder, so every executor can reach them and a lost executor never takes data with it.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the whole cluster")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` (and Spark ML's checkpoints) use the shared folder.

    A checkpoint folder already set on the SparkContext is kept as it is.
    """
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path + "/rdd-checkpoints")
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/logloom/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str) -> str:
    """The stable folder of ``job`` below the shared folder (reruns write to the same place)."""
    return f"{shared_dir(spark)}/logloom/{job}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and return a reader of it.

    Used where a result is read more than once: it is computed a single time, later readers
    start from files every executor can reach, and a lost executor never forces the upstream
    work to run again. The copy is deleted when the application ends.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    remove_on_exit(df.sparkSession, path)
    return df.sparkSession.read.parquet(path)


def remove_on_exit(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote when the Spark application ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
