"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from burstwatch.session import checkpoint_root


def new_path(spark: SparkSession, purpose: str) -> str:
    """A path under the session's checkpoint folder that nothing else uses."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    This cuts the lineage: what follows survives the loss of any executor, and
    nothing before it runs twice.
    """
    path = new_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
