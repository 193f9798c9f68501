"""Session helpers shared by the jobs."""

from __future__ import annotations

import gc
import os
import tempfile
import time

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tillwise") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster the master and the checkpoint folder come from the
    deployment; the defaults here are for a single machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there. Only when the setting is absent,
    as on a laptop or in tests, a fresh private folder is made and set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    local = tempfile.mkdtemp(prefix="tillwise-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Iterative jobs call this every round so that a lost executor recomputes
    from the last round, not from the first scan.
    """
    checkpoint_dir(df.sparkSession)
    df = df.persist()
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def release_files(spark: SparkSession) -> None:
    """Let Spark delete the files of shuffles and checkpoints that no table needs any more.

    Spark does that when the driver collects garbage. A driver with free memory
    may not do so for half an hour, while a job of several large steps fills the
    disks. Jobs call this between such steps.
    """
    gc.collect()
    time.sleep(1.5)  # Python passes on what it has dropped about once a second
    spark.sparkContext._jvm.System.gc()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for tables a job writes."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        import uuid

        return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=base)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``--py-files``).

    Operators that run Pandas UDFs call this first. The package is zipped
    once per Spark application and handed to ``addPyFile``, which copies
    it to every executor; deployments that install the package on the
    executors lose nothing by it.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tillwise-pyfiles-")
    archive = os.path.join(folder, "tillwise.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.join("tillwise", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
