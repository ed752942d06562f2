"""Session helpers: where jobs persist intermediate tables, and the settings they expect."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings a reconciliation job benefits from; applied only where the session
# has not set them already, so a cluster's own tuning always wins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM never compiles a method of over 8,000 bytes, and one made of all parsing rules
    # is longer. Above this limit Spark makes several short methods instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def shared_dir(spark: SparkSession) -> str:
    """The folder for persisted job tables: the session's ``spark.checkpoint.dir``.

    On a cluster this must name shared storage, so that tables written by one
    executor survive its loss. When it is unset (local runs and tests) a fresh
    folder is created and registered as the checkpoint folder; on a cluster that
    is an error, as each machine would write to its own disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not base:
        base = tempfile.mkdtemp(prefix="paymatch-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", base)
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one written table."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
