"""Session settings and shared scratch locations.

Jobs that cut lineage (``DataFrame.checkpoint``) or stage intermediate tables
write under the checkpoint directory the cluster names in
``spark.checkpoint.dir``: on a cluster that is shared storage that survives the
loss of an executor. Only when a session has no such setting (a notebook or a
test on one machine) is a directory of our own set.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs of this package: AQE for runtime re-planning and
# skew handling, UTC for stamp and Julian-day arithmetic, and Arrow batches
# capped by bytes because one row of a file table carries a whole file.
# Checkpoints of intermediate tables are removed by Spark once unreferenced.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory. Where it is unset, a session on one
    machine gets a local one; on a cluster that is an error, as executors
    couldn't share it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="driftline-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint directory."""
    return f"{checkpoint_dir(spark)}/driftline/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED_TO: set[str] = set()




def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Functions that run Python on executors (``mapInArrow`` decoders, state
    functions) call this. A one-task probe asks a worker whether it can import
    the package already (installed on the cluster, or sent with
    ``--py-files``); only if not is a zip of it built on the driver and added
    with ``addPyFile``, which Spark copies to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_TO:
        return
    def can_import(_) -> bool:
        import importlib.util

        return importlib.util.find_spec("driftline") is not None

    if all(sc.parallelize([0], 1).map(can_import).collect()):
        _SHIPPED_TO.add(sc.applicationId)
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive_base = os.path.join(tempfile.mkdtemp(prefix="driftline-pyfiles-"), "driftline")
    zip_path = shutil.make_archive(
        archive_base, "zip", root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir)
    )
    sc.addPyFile(zip_path)
    _SHIPPED_TO.add(sc.applicationId)
