"""A lasting place for published tables, in which readers always find a whole one.

Every publication of a table goes to a new folder. The manifest, written last, names the
folder of each table that is in service; until then readers keep the earlier one, so a write
that stops halfway loses nothing. Folders no longer in service are left to the operator.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealflow.sinks.snapshots import CSV_OPTIONS, publish_text, stringify

MANIFEST_SCHEMA = (
    "step bigint, run_id string, table_name string, status string, published boolean, row_count bigint, "
    "served_run_id string, served_rows bigint, served_version string"
)

#: The folder of all versions of a table gets no mark of success; the manifest says what is whole.
_NO_MARK = ("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")


def _read_or_empty(spark: SparkSession, schema: str | StructType, path: str, **options: str) -> DataFrame:
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_manifest(spark: SparkSession, target_dir: str) -> DataFrame:
    """One row per finished run and table, in the order of ``step``; empty before the first run."""
    return _read_or_empty(spark, MANIFEST_SCHEMA, f"{target_dir}/manifest")


def _in_service(spark: SparkSession, target_dir: str) -> dict[str, dict]:
    """The newest manifest row of each table, of which there are seven."""
    newest = read_manifest(spark, target_dir).groupBy("table_name").agg(F.max_by(F.struct("*"), "step").alias("row"))
    return {r["table_name"]: r["row"].asDict() for r in newest.collect()}


def served_table(spark: SparkSession, target_dir: str, name: str) -> DataFrame | None:
    """The table that is in service under ``target_dir``, or None if it was never published."""
    row = _in_service(spark, target_dir).get(name)
    if row is None or row["served_version"] is None:
        return None
    return spark.read.parquet(f"{target_dir}/tables/{name}/{row['served_version']}")


class Publication:
    """The tables of successive runs on their way into service, each table written for all runs together."""

    def __init__(self, spark: SparkSession, target_dir: str, run_ids: list[str]):
        self.spark, self.target_dir, self.run_ids = spark, target_dir, run_ids
        self.name = uuid.uuid4().hex
        self.served = _in_service(spark, target_dir)
        self.first = max((r["step"] for r in self.served.values()), default=-1) + 1
        self.rows: list[tuple] = []

    def write(self, name: str, statuses: list[str], table: DataFrame, columns: list[str], allow_partial: bool) -> DataFrame:
        """Write ``columns`` of a table for each run whose status is ``complete``, or for all; returns them read back.

        ``statuses`` are in the order of the runs, which ``table`` tells apart by ``run_id``. The
        result names each row's new ``version`` of the table. For other runs the earlier version stays
        in service, if there is one.
        """
        folder, empty = f"{self.target_dir}/tables/{name}", f"version={self.name}-empty"
        ready = {run: f"{self.name}-{n}" for n, run in enumerate(self.run_ids) if allow_partial or statuses[n] == "complete"}
        versions = self.spark.createDataFrame(list(ready.items()), "run_id string, version string")
        rows = table.join(F.broadcast(versions), "run_id").select(*columns, "version")
        counts = {}
        if ready:
            # Rows of a version come together, so that it has few files, however many tasks made them.
            rows.hint("rebalance", "version").write.mode("append").partitionBy("version").option(*_NO_MARK).parquet(folder)
        back = _read_or_empty(self.spark, rows.schema, f"{folder}/version={self.name}-*", basePath=folder)
        if ready:
            counts = {r["version"]: r["count"] for r in back.groupBy("version").count().collect()}
        if len(counts) < len(ready):
            rows.drop("version").limit(0).write.parquet(f"{folder}/{empty}")
            publish_text(None, f"{self.target_dir}/text/{name}/{empty}")
        old = self.served.get(name, {})
        served = tuple(old.get(c) for c in ("served_run_id", "served_rows", "served_version"))
        for n, (run, status) in enumerate(zip(self.run_ids, statuses, strict=True)):
            count = counts.get(ready.get(run), 0)
            if run in ready:
                served = (run, count, f"version={ready[run]}" if count else empty)
            self.rows.append((self.first + n, run, name, status, run in ready, count, *served))
        return back

    def write_text(self, name: str, table: DataFrame) -> None:
        """Write the text exports that belong to the new versions of a table, in the order of its rows."""
        text = stringify(table, keep=("version",)).write.mode("append").partitionBy("version")
        text.options(**CSV_OPTIONS).option(*_NO_MARK).csv(f"{self.target_dir}/text/{name}")

    def finish(self) -> DataFrame:
        """Put the new versions into service, all by one file; returns the runs' manifest rows."""
        done = self.spark.createDataFrame(self.rows, MANIFEST_SCHEMA)
        done.coalesce(1).write.mode("append").parquet(f"{self.target_dir}/manifest")
        return read_manifest(self.spark, self.target_dir).where(F.col("step") >= self.first)
