"""Where jobs put what they write.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``,
each run under a fresh sub-folder, so a job never overwrites what it reads and
an executor loss only re-runs the tasks of the stage that lost it. Only a local session,
whose tasks all run on this machine, gets a temporary folder where none is named.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dealflow-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/dealflow/{job}/{uuid.uuid4().hex}"


@contextmanager
def rows_at_a_time(spark: SparkSession, most: int) -> Iterator[None]:
    """Jobs that run meanwhile hand Python functions batches of at most ``most`` rows.

    A batch is held whole on both sides, and more than once while it is passed on, so rows
    with long texts need smaller batches than Spark's default.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= most:
        spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    Reading the written table back cuts the lineage, so later use never
    recomputes the plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The schema is given, so that the values of partition folders keep their type.
    return df.sparkSession.read.schema(df.schema).parquet(path)
