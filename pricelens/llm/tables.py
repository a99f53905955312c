"""Tables of the text corpus, and intermediate tables on storage that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shielded(docs: DataFrame, used: Collection[str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all columns but the ``used`` ones renamed, so that no helper column can meet them.

    The second result gives a DataFrame that came from the first its own names back.
    """
    names = {c if c in used else f"own column {i}": c for i, c in enumerate(docs.columns)}
    return docs.toDF(*names), lambda out: out.toDF(*[names.get(c, c) for c in out.columns])


def shared_path(spark: SparkSession, label: str) -> str:
    """A new path under the session's checkpoint folder (``spark.checkpoint.dir``).

    A session without that setting gets a checkpoint folder inside its
    warehouse, which every executor can reach as well.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return f"{context.getCheckpointDir()}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the checkpoint folder and read back.

    The written table cuts the lineage: losing an executor costs a re-read,
    and every later use reads compact columns instead of recomputing them.
    """
    path = shared_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
