"""Session helpers: time zone pinning and shared scratch folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so day boundaries do not depend on the host.

    JSON objects may repeat a key, as the format allows; the last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Uses the context's checkpoint folder, set from ``spark.checkpoint.dir``.
    Jobs that cut lineage or stage tables write below it, so executors that
    are lost and replaced can still read what was written. Only a local-mode
    session without the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir=tempfile.gettempdir()))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/meteomart/{name}-{uuid.uuid4().hex}"


def checkpointed(df):
    """Materialise ``df`` with a reliable checkpoint in the shared folder.

    Used where one result feeds several actions that must agree, or where an
    iterative job would otherwise grow its lineage every round.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df):
    """Materialise ``df`` as compressed Parquet in the shared folder and read it back.

    Takes a small part of a checkpoint's space, so it suits tables that grow with
    the sales. File and place in it (``_metadata``) identify each row for good.
    """
    path = scratch_path(df.sparkSession, "staged")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ensure_on_executors(spark: SparkSession) -> None:
    """Make this package importable by Python workers before a pandas UDF runs.

    Executors of a cluster do not share the driver's source tree, so the
    package is zipped once per application and shipped with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    shared = shared_root(spark)
    local_shared = shared[len("file:"):] if shared.startswith("file:") else shared
    if "://" in shared or not os.path.isdir(local_shared):
        folder = tempfile.mkdtemp(prefix="run-")
    else:
        folder = os.path.join(local_shared, "meteomart-pyfiles", uuid.uuid4().hex)
        os.makedirs(folder)
    archive = os.path.join(folder, "meteomart.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def cluster_settings(input_bytes: int, executor_cores: int, executors: int,
                     target_partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Spark settings sized for a data volume, to pass to the session builder.

    Scan splits and shuffle partitions aim at ``target_partition_bytes`` so a
    task's data fits comfortably in executor memory; the shuffle partition
    count is at least two waves of tasks. Adaptive execution then coalesces
    small shuffle partitions and splits skewed ones at run time.
    """
    slots = max(1, executor_cores * executors)
    partitions = max(2 * slots, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Remove checkpoint files once the DataFrames that made them are gone.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
