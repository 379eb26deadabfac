"""Where jobs put the data they derive.

Derived tables, checkpoints and landing folders go below the cluster's shared
folder, the one named by ``spark.checkpoint.dir``. It is read from the
session. Only a local session without one (a laptop or a test run) gets a
fresh folder of its own; a cluster session without one is an error, because a
machine-local folder would not be visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


def _configured_folder(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as a URI or path without a trailing '/'."""
    try:
        sc = spark.sparkContext
    except (NotImplementedError, PySparkException):
        # Sessions without a JVM context (Spark Connect) only have the setting.
        sc = None
    if sc is None:
        folder = _configured_folder(spark)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        return folder.rstrip("/")
    folder = sc.getCheckpointDir()
    if not folder:
        configured = sc.getConf().get("spark.checkpoint.dir", None) or _configured_folder(spark)
        if configured:
            sc.setCheckpointDir(configured)
            folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of ``purpose``.

    Each call gets its own folder, so a lazy DataFrame from an earlier call is
    never overwritten underneath its reader.
    """
    return f"{shared_folder(spark)}/epistats/{purpose}-{uuid.uuid4().hex[:12]}"


# Target bytes per task for scans and shuffles: large enough to amortise task
# overhead, small enough for a sort or aggregate to stay mostly in memory.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Spark settings sized for a run over ``input_bytes`` of Parquet on ``cores`` cores.

    Shuffle partitions are chosen so each holds about ``partition_bytes`` of
    the input (at least two waves of tasks over the cluster); AQE then
    coalesces small ones and splits skewed join partitions at run time. Split
    size for scans matches the same target. The result is a plain dict so the
    caller decides whether to apply it (a shared session's owner may not want
    its settings changed).
    """
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set each SQL setting of ``settings`` on the session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
