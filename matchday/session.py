"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that write tables, stream checkpoints or lineage cuts need a folder that every executor
and a restarted driver can reach. The cluster names it in ``spark.checkpoint.dir``; that
setting is read from the session. Only a local session without it gets a fresh folder of its
own (as in tests); a cluster session without it is an error, because a machine-local folder
would not survive the loss of that machine.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (a Connect client)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, without a trailing slash."""
    sc = _context(spark)
    folder = spark.conf.get(_CONF, None)
    if not folder and sc is not None:
        folder = sc.getCheckpointDir()
    if not folder:
        master = (sc.master if sc is not None else spark.conf.get("spark.master", "")) or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder shared by the cluster before running this job")
        folder = tempfile.mkdtemp(prefix="matchday-")
        spark.conf.set(_CONF, folder)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job's outputs, distinct for each set of input paths."""
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12] if inputs else "default"
    return f"{shared_folder(spark)}/matchday/{job}/{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, so a lost executor replays from there."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
