"""Spark session defaults and the shared working folder.

Jobs that must cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Setting that names where streaming jobs keep their state.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "burstwatch", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the library's defaults; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a new private folder; a cluster session
    without one is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir")
        if configured:
            # The setting names the shared folder; make it the context's
            # checkpoint folder too, so DataFrame.checkpoint() can use it.
            sc.setCheckpointDir(configured)
            current = sc.getCheckpointDir() or configured
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running streaming or backfill jobs")
        current = tempfile.mkdtemp(prefix="burstwatch-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, for results that are read several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "burstwatch", f"{purpose}-{uuid.uuid4().hex[:12]}")
    if root.startswith("file:") or "://" not in root:
        os.makedirs(_strip_scheme(path), exist_ok=True)
    return path
