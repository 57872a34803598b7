"""Session helpers: the shared work folder for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  Only a local-mode
    session without the setting gets a fresh folder of its own, which is
    then registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    folder = tempfile.mkdtemp(prefix="paysight-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work folder."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the session's checkpoint folder and read it back.

    Used where one intermediate feeds several branches of a plan, so the
    expensive decode upstream runs once, and the lineage is cut at a reliable
    copy that survives the loss of an executor.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table of its own under the work folder and read it from there.

    Like :func:`materialize`, but readers fetch only the columns they use, and the
    optimizer knows the table's size, so it can tell whether a join may broadcast it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
