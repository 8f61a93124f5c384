"""Where jobs keep their tables, exports and checkpoints when not told.

Everything goes under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage that
every executor and the driver can reach.  Only a local-mode session without
one gets a fresh local folder, which is then also set as its checkpoint
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions if missing."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    base = tempfile.mkdtemp(prefix="tapcube-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh, unique folder for one run under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/tapcube-{label}-{uuid.uuid4().hex[:12]}"


def run_prefix(run_dir: str) -> str:
    """Catalog database prefix for a run folder, unique like the folder."""
    return "r" + run_dir.rsplit("-", 1)[-1] + "_"
