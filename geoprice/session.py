"""Session settings and the shared work folder.

Jobs that must write tables (the geo and price tables, the clean facts, the
quarantine, stream checkpoints) write them under the cluster's shared
checkpoint folder, named by ``spark.checkpoint.dir``.  A session that has none
gets one only when the caller asks for it explicitly (tests do).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings the flows rely on: adaptive execution re-plans joins with measured
# sizes (broadcast when a side turns out small, skew splitting when a key is hot)
# and coalesces small shuffle partitions.  Timestamps are handled in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (the running rent histogram) lives in RocksDB on local
    # disk rather than on the executor heap, so it can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "geoprice",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``checkpoint_dir`` is only applied when the cluster has not named one.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir is not None and checkpoint_folder(spark) is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder for tables a job writes.

    Raises when the session names no checkpoint folder: written tables must
    live on storage every executor and a restarted driver can reach.
    """
    root = checkpoint_folder(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    return os.path.join(root.rstrip("/"), "geoprice", *parts)


def dataset_tag(data_dir: str) -> str:
    """A short stable name for an input folder, to keep outputs of different inputs apart."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
