"""Session helpers: building a session, reading its shared checkpoint folder and
materialising intermediate tables without keeping long lineages alive."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "odlens",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed join partitions split at run time. ``checkpoint_dir`` is only used
    when the cluster has not named one already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_location(spark):
        set_checkpoint_location(spark, checkpoint_dir)
    return spark


def checkpoint_location(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    loc = spark.sparkContext.getCheckpointDir()
    if loc:
        return loc
    return spark.conf.get(CHECKPOINT_CONF, None) or None


def set_checkpoint_location(spark: SparkSession, path: str) -> None:
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)


def ensure_checkpoint_location(spark: SparkSession) -> str:
    """The session's checkpoint folder; when none is configured, a fresh one is set.

    Clusters should configure ``spark.checkpoint.dir`` on shared storage; the
    fallback is a new local folder, which only suits single-machine sessions.
    """
    loc = checkpoint_location(spark)
    if loc:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(loc)
        return loc
    import tempfile
    import warnings
    loc = tempfile.mkdtemp(prefix="odlens-checkpoints-")
    warnings.warn(f"{CHECKPOINT_CONF} is not set; using {loc}, which only suits a single machine")
    set_checkpoint_location(spark, loc)
    return loc


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint location for a written stage.

    Each call returns a new, unique location so concurrent or repeated runs
    never collide; nothing outside it is touched.
    """
    base = ensure_checkpoint_location(spark)
    return f"{base.rstrip('/')}/odlens-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Uses a reliable checkpoint into the shared checkpoint folder when the
    session names one, so a lost executor never forces recomputation of the
    whole upstream plan; otherwise falls back to a memory-and-disk cache.
    """
    spark = df.sparkSession
    if checkpoint_location(spark):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(checkpoint_location(spark))
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (Arrow-batched functions).

    Equivalent to ``--py-files``: the package folder is zipped once per
    application and added with ``addPyFile``, so executors that do not have it
    installed can still run the grouped and mapped pandas functions.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="odlens-pyfiles-"), "odlens.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(out)
    _SHIPPED.add(sc.applicationId)
