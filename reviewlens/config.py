"""Session settings and the shared work folder.

Jobs that must materialise intermediate tables (checkpoints, staged writes, model
directories, stream progress) do it under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage; the
library never invents a machine-local folder there.  Only a ``local[...]`` master
without a configured folder gets a private temporary one, so that tests and
laptop runs work out of the box.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on; applied by ``configure`` only where the session has none.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Tables of all pairs repeat long patterns, which the default codec shortens far less.
    "spark.sql.parquet.compression.codec": "zstd",
    # What streams remember may outgrow memory; this store keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply RECOMMENDED_CONF for keys the session leaves unset, and ship the package to executors."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas UDFs unpickle functions by module).

    Zips the installed package once per SparkContext and adds it with ``addPyFile``, the
    standard way of distributing Python code to executors.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="reviewlens-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(target, "reviewlens"), "zip", root_dir=os.path.dirname(package_dir),
        base_dir=os.path.basename(package_dir),
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure Spark checkpoints go there too."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not root and current:
        root = current
    if not root:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...) "
                "so intermediate tables survive executor loss"
            )
        root = tempfile.mkdtemp(prefix="reviewlens-")
    if not current:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "reviewlens", *parts, uuid.uuid4().hex[:12])


def default_parallelism(spark: SparkSession) -> int:
    return max(1, int(spark.sparkContext.defaultParallelism))
