"""Shared working folders for jobs that write intermediate or output tables.

Jobs that need somewhere to write (landing, curated and presentation zones of a
run, lineage cuts in iterative jobs) use the folder the cluster names in
``spark.checkpoint.dir``. It must be visible to every executor, so it is read
from the session and never replaced by a machine-local folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from lakemart.sources.tables import join_path


class WorkspaceNotConfigured(RuntimeError):
    pass


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext)."""
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            folder = None
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise WorkspaceNotConfigured(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(join_path(shared_dir(spark), "checkpoints"))
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job: ``<shared>/runs/<label>-<utc time>-<id>``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return join_path(shared_dir(spark), "runs", f"{label}-{stamp}-{uuid.uuid4().hex[:8]}")


def cut_lineage(df):
    """Materialise ``df`` in the shared folder and return a DataFrame reading it back.

    Used before a DataFrame is reused by several actions, or inside iterative
    jobs, so a lost executor does not force recomputing a long plan. Raises
    :class:`WorkspaceNotConfigured` if the session names no shared folder.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
