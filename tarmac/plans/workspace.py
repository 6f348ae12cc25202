"""Where jobs write intermediate and output data.

Jobs that write tables, stream checkpoints or models take explicit paths.
When a caller has none, ``scratch_path`` derives a fresh folder under the
shared folder the cluster names in ``spark.checkpoint.dir``, so every
executor and a restarted driver can reach it. No job falls back to a
machine-local temporary folder: if no checkpoint folder is configured the
caller must pass paths.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir or pass explicit paths"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path ``<checkpoint root>/tarmac/<name>-<unique id>``."""
    return f"{checkpoint_root(spark)}/tarmac/{name}-{uuid.uuid4().hex[:12]}"


def stable_path(spark: SparkSession, name: str, key: str) -> str:
    """A folder path that is the same for the same ``name`` and ``key`` on every run.

    Used for outputs that later runs should find again, such as a fitted
    model for a given data folder.
    """
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tarmac/{name}-{digest}"


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], output_dir: str, at_once: int = 4) -> dict[str, DataFrame]:
    """Write independent tables under their names, several at a time, and return them as read back."""

    @inheritable_thread_target(spark)
    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").parquet(f"{output_dir}/{name}")

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(write, tables))
    return {name: spark.read.schema(df.schema).parquet(f"{output_dir}/{name}") for name, df in tables.items()}
