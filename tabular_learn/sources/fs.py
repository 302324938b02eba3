"""Small file-system helpers over Hadoop's FileSystem, so paths on any cluster store work.

Work tables live under the folder named by the session setting
``spark.checkpoint.dir``. Nothing here deletes a path it was given.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

PACKAGE_DIR = "tabular_learn"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def work_root(spark: SparkSession) -> str:
    """The shared folder for work tables: ``spark.checkpoint.dir`` of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def stable_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A folder that is the same for the same job, inputs and library version, so a restart
    finds its progress; state written by another version of the library is not reused."""
    from tabular_learn import __version__

    digest = hashlib.sha1("\x1f".join((__version__, *keys)).encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/{PACKAGE_DIR}/{job}/{digest}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job."""
    return f"{work_root(spark)}/{PACKAGE_DIR}/{job}/run-{uuid.uuid4().hex}"
