"""Session construction and the shared folders a job writes to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

#: Settings every fxstar session relies on: UTC wall-clock for timestamps,
#: adaptive execution (runtime broadcast conversion, skew splitting and
#: partition coalescing) and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

WAREHOUSE_CONF = "spark.fxstar.warehouse.dir"


def build_session(master: str = "local[*]", app_name: str = "fxstar",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with fxstar's settings.

    ``checkpoint_dir`` is applied only when the cluster names none in
    ``spark.checkpoint.dir``; on a cluster that setting points at a shared
    folder and must win.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in BASE_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    if checkpoint_dir is not None and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _setting(spark: SparkSession, key: str) -> str | None:
    try:
        return spark.conf.get(key, None) or None
    except Exception:
        return None


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A local-mode session (one machine) without one gets a fresh local folder; on a
    cluster the setting must name a shared folder, so its absence is an error.
    """
    root = _setting(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if not root and required and spark.sparkContext.master.startswith("local"):
        import tempfile
        root = tempfile.mkdtemp(prefix="fxstar-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    if not root and required:
        raise RuntimeError("spark.checkpoint.dir is not set; fxstar needs a shared folder "
                           "for checkpoints and warehouse output")
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    """Where jobs keep their tables: ``spark.fxstar.warehouse.dir`` when set, else a
    ``fxstar-warehouse`` folder beside the checkpoints."""
    root = _setting(spark, WAREHOUSE_CONF)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/fxstar-warehouse"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, so runs never overwrite each other."""
    return f"{warehouse_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts]) if "://" in base else os.path.join(base, *parts)
