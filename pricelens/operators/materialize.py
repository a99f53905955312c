"""Materialising a DataFrame that several branches of a plan reuse."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def reusable(df: DataFrame, small: bool = False) -> DataFrame:
    """Materialise ``df`` once when it feeds several branches or actions.

    With a checkpoint directory configured for the session (shared storage
    on a cluster), ``df`` is written there as Parquet and read back: it is computed
    once, its lineage is cut, and a lost executor costs a re-read rather than a
    recomputation. Compressed columns take a fraction of the space of Spark's own
    checkpoints, which hold whole rows, and later steps read only the columns
    they need. Without a checkpoint directory, ``df`` is persisted in memory and on local
    disk, which Spark rebuilds from lineage if an executor is lost. ``small``
    marks tables bounded by groups rather than rows; they are treated alike.
    """
    folder = df.sparkSession.sparkContext.getCheckpointDir()
    if folder:
        path = f"{folder}/reusable-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
