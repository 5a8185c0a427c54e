"""Where jobs keep their outputs, state and checkpoints.

Everything a job writes goes below the shared folder that the cluster names
in ``spark.checkpoint.dir``, so every executor sees it and it outlives lost
executors.  Only in local mode, when the setting is absent, a fresh folder
is made for the session.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors.

    Taken from the running context or from ``spark.checkpoint.dir``; a local
    session without either gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = sc.getConf().get("spark.checkpoint.dir")
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="stationstats-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """The folder of a job over the tables in ``base_dir``: the same one each time.

    It lies in the folder that ``spark.checkpoint.dir`` names, so a later
    session replaces or resumes what an earlier one left; without that
    setting it lasts as long as the session.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir") or shared_root(spark)
    return f"{root.rstrip('/')}/stationstats/{job}/{hashlib.sha256(base_dir.encode()).hexdigest()[:16]}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job below the shared root."""
    return f"{shared_root(spark)}/stationstats/{job}/{uuid.uuid4().hex[:12]}"
