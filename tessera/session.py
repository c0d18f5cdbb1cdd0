"""Where jobs keep the files they write.

Every job that materialises data (published tables, quarantine, snapshots,
text reports, checkpoints that cut lineage) writes below one shared folder:
the ``spark.checkpoint.dir`` the cluster configures.  Each run takes a new,
uniquely named sub-folder, so a job never overwrites a folder that is being
read and two runs never collide.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """Shared folder for job output, read from the session.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a private folder of its own, because
    there the driver's disk is the only disk.
    """
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() if sc else None)
    if not root:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        root = sc.getCheckpointDir()
    elif sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared root, unique to this call."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder that this run wrote its final name, which must be free."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path(target)) or not files.rename(path(source), path(target)):
        raise FileExistsError(f"{source} could not be renamed to {target}")


def run_concurrently(actions, max_parallel: int = 8) -> list:
    """Run independent Spark actions (callables) as concurrent jobs.

    Spark schedules the jobs' tasks side by side, so several small writes do
    not leave executors idle while each job starts and finishes.  Results are
    returned in the order of ``actions``; the first failure is raised.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
