"""Session construction and shared work folders."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so calendar functions are stable, AQE so
# joins against aggregates pick broadcast from measured sizes and skewed
# partitions are split at runtime.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def sizing_conf(input_bytes: int, partition_bytes: int = 256 * 1024 ** 2, expansion: float = 3.0,
                broadcast_bytes: int = 64 * 1024 ** 2, max_partitions: int = 100_000) -> dict[str, str]:
    """Shuffle and scan settings sized for ``input_bytes`` of compressed Parquet input.

    The first shuffle of the tap table (the deduplication) moves roughly the
    decompressed input, ``expansion`` times the compressed size.  Starting
    with enough partitions for ``partition_bytes`` each keeps tasks in memory;
    AQE then coalesces small partitions and splits skewed ones at runtime.
    Scans split files into half-size chunks so map tasks stay short.  The
    partition count is capped at ``max_partitions`` (map-output metadata grows
    with it); past the cap partitions grow instead, and the sort-based
    operators spill.
    """
    partitions = min(max_partitions, max(200, -(-int(input_bytes * expansion) // partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
    }


def build_session(master: str | None = None, app_name: str = "railpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  Only a
    local-mode session without the setting gets a fresh temporary folder, which
    is then registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="railpulse-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/railpulse/{name}/{uuid.uuid4().hex}"


def table_folder(spark: SparkSession, base_dir: str, name: str) -> str:
    """The lasting folder of table ``name`` built from the sources in ``base_dir``, the same in every session.

    It lies under the setting ``spark.railpulse.tables.dir``, else under
    ``spark.checkpoint.dir``; a session with neither keeps its tables in its own
    checkpoint folder.
    """
    root = (spark.conf.get("spark.railpulse.tables.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
            or checkpoint_root(spark))
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/railpulse/tables/{source}/{name}"
