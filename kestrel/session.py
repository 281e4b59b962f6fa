"""Session settings the reports rely on."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC.

    All reports state dates as UTC dates of instants, or as dates of a fixed
    local offset computed explicitly; neither may depend on the machine zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


# A task reads about 500 small files at this cost, not 32 as at Spark's own,
# and a few tasks look up the files of many folders, not one for each folder.
SMALL_FILES = {"spark.sql.files.openCostInBytes": "256k", "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200"}


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Settings for reading very many small files, for the jobs run and the
    streams started inside; the session's own ones hold again afterwards."""
    before = {k: spark.conf.get(k, None) for k in SMALL_FILES}
    try:
        for k, v in SMALL_FILES.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there and it is used as is. Only when the
    session names none (a local run) is a fresh local folder taken.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="kestrel-ckpt-")
        spark.conf.set("spark.checkpoint.dir", local)
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; a cluster run needs a shared folder there"
    )
