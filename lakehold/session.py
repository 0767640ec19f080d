"""Where jobs keep their files.

Every job that stores a table or a streaming checkpoint writes below the folder Spark is configured
to use for checkpoints (``spark.checkpoint.dir``).  On a cluster that folder is shared storage, so
written tables and checkpoints survive the loss of any executor.  Only a local-mode session without
that setting gets a fresh temporary folder; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting a local one only when unset."""
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if value:
        return value.rstrip("/")
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at shared storage before running jobs"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lakehold-"))
    return context.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/lakehold/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of a local session.

    Steps that run Python on executors (Arrow-batched functions) need the package there.  On a
    cluster it is installed on the executors (or passed with ``--py-files``) like any other
    dependency.  In local mode the workers are started from Spark's own directory, so a zip of
    the package is added to the session once.
    """
    context = spark.sparkContext
    if not context.master.startswith("local"):
        return
    key = context.applicationId
    if key in _SHIPPED:
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="lakehold-pkg-")
    target = os.path.join(folder, "lakehold.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    context.addPyFile(target)
    _SHIPPED.add(key)
