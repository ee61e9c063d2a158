"""Where jobs keep intermediate and staged data.

Jobs that need to cut lineage or stage a table write under the folder the
cluster names in ``spark.checkpoint.dir``: a shared file system every
executor reaches, so staged data survives the loss of any executor.  The
library never invents a machine-local folder and never changes session
settings.
"""

from __future__ import annotations

import uuid
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Raises when it is not configured: staging data on a machine-local folder
    would be lost with the executor that wrote it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back.

    Used to materialise a result before a later step overwrites one of its
    inputs, and to cut long lineages.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _located(spark: SparkSession, path: str):
    """The Hadoop path behind ``path`` and its file system."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and host, the same text for every way to write it."""
    located, system = _located(spark, path)
    return system.makeQualified(located).toString().rstrip("/")


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder with anything in it."""
    located, system = _located(spark, path)
    return system.exists(located) and len(system.listStatus(located)) > 0


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` ran to its end."""
    located, system = _located(spark, f"{path.rstrip('/')}/_SUCCESS")
    return system.exists(located)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made with ``fresh_dir``."""
    located, system = _located(spark, path)
    system.delete(located, True)


def count_at_most(df: DataFrame, limit: int) -> int | None:
    """Row count of ``df`` when it has at most ``limit`` rows, else None.

    Reads at most ``limit + 1`` rows, so the check stays cheap when the
    frame is large.
    """
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    Beyond ``max_rows`` the frame is returned as is and Spark plans a shuffle
    join (adaptive execution may still switch to broadcast at run time).
    """
    from pyspark.sql import functions as F

    if count_at_most(df, max_rows) is not None:
        return F.broadcast(df)
    return df
