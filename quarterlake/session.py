"""Session helpers: shared work folders and settings for large inputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without that setting gets a fresh temporary folder, which
    is also registered as its checkpoint directory. A cluster session without
    it is refused, because a machine-local folder is not visible to every
    executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="quarterlake-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/quarterlake/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder.

    The table is computed once and read back, which cuts the lineage like a
    reliable checkpoint without evaluating the plan a second time, and
    survives the loss of any executor.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Target bytes per shuffle partition and per file split on a large cluster.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Session settings sized for a job reading ``input_bytes`` on ``cores``.

    Shuffle partitions start at about one per 256 MiB of input (at least two
    waves of the cluster's cores) and adaptive execution coalesces them from
    the real shuffle sizes, splits skewed join partitions and rebalances
    partitioned writes. File splits are 256 MiB. Streaming state goes to
    RocksDB, which keeps large de-duplication state off the JVM heap.
    """
    n = max(2 * cores, -(-input_bytes // PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int, cores: int) -> None:
    """Apply ``scale_settings`` to a session (runtime SQL settings only)."""
    for k, v in scale_settings(input_bytes, cores).items():
        spark.conf.set(k, v)
