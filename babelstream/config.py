"""Session-level settings the jobs read, with defaults.

All settings are ordinary Spark confs, so a cluster sets them once in
``spark-defaults.conf`` or on the submit command line.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Largest lookup relation (in estimated bytes) that is broadcast to every task.
BROADCAST_LIMIT_CONF = "babelstream.broadcast.maxBytes"
BROADCAST_LIMIT_DEFAULT = 256 * 1024 * 1024

# Number of salt buckets a shuffled lookup spreads each hot word over.
SALT_BUCKETS_CONF = "babelstream.join.saltBuckets"
SALT_BUCKETS_DEFAULT = 64


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(BROADCAST_LIMIT_DEFAULT)))


def salt_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get(SALT_BUCKETS_CONF, str(SALT_BUCKETS_DEFAULT)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables and streaming checkpoints below it, so
    a lost executor never loses state that lived only on its local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor shares")
        # a single-machine session: its own disk is the shared folder
        root = tempfile.mkdtemp(prefix="babelstream-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Applications that have the package.
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python code in tasks (pandas UDFs) call this; it zips the
    installed package on the driver and adds it with ``addPyFile``, which is
    what ``--py-files`` does at submit time. Every streaming query has a session
    of its own, with settings that others do not see, so sessions share this.
    """
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    # the archive is code, served by the driver to executors like --py-files; Spark takes each file name once
    base = tempfile.mkdtemp(prefix="babelstream-pyfiles-")
    archive = shutil.make_archive(f"{base}/babelstream-{uuid.uuid4().hex[:12]}", "zip", os.path.dirname(here), os.path.basename(here))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(application)
