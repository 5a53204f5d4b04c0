"""Cutting lineage in long or iterative jobs.

Reliable checkpoints go to the folder named by the session's
``spark.checkpoint.dir`` (a shared file system on a cluster), so a lost
executor does not force recomputing the whole lineage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it if needed.

    The folder named by ``spark.checkpoint.dir`` wins.  Only a local-mode
    session without one gets a fresh private folder; on a cluster a missing
    setting is an error, since executors need a shared file system.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_SETTING, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sales-signals-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a shared folder before running iterative jobs")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint and return it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and read it back.

    Unlike a checkpoint the copy is columnar and compressed, and it is
    computed only once.  Later steps start from these files, so a lost
    executor repeats no work that came before them.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
