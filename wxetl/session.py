"""Session-level helpers: shared work folders and size-checked broadcasts.

Nothing here changes session settings. Intermediate results that must survive the loss
of an executor are written under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a derived lookup table may have and still be broadcast.
# Above it the join shuffles both sides and adaptive execution splits skewed keys.
DEFAULT_BROADCAST_ROWS = 500_000


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if the cluster names one."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for intermediate outputs"
        )
    return f"{root.rstrip('/')}/wxetl-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute a DataFrame once and cut its lineage.

    The rows are written as Parquet under the shared checkpoint folder and read back, so
    the plan runs once, a lost executor does not force a recomputation from the raw
    scan, and later joins see the real size. Without a checkpoint folder the rows are
    persisted in memory and on disk instead.
    """
    if checkpoint_root(df.sparkSession) is not None:
        path = work_dir(df.sparkSession, name)
        df.write.option("compression", "zstd").parquet(path)
        return df.sparkSession.read.parquet(path)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast a derived lookup table only when its measured size allows it.

    The table is materialized and counted first. Within the bound it carries a broadcast
    hint, so the large side of the join is never shuffled; beyond it the plain DataFrame
    is returned and the join falls back to a shuffle join, where adaptive execution
    splits skewed keys.
    """
    limit = DEFAULT_BROADCAST_ROWS if max_rows is None else max_rows
    kept = materialize(df)
    if kept.count() <= limit:
        return F.broadcast(kept)
    return kept
