"""Entity tables as landed Parquet, one folder per table under a base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The six CRM entities and the time columns each one carries as text.
ENTITY_TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    "deals": ("add_time", "update_time", "close_time", "expected_close_date", "first_won_time"),
    "organizations": ("add_time", "update_time"),
    "activities": ("due_date", "add_time", "update_time", "marked_as_done_time"),
    "leads": ("add_time", "update_time"),
    "users": (),
    "notes": ("add_time", "update_time"),
}

# Entity name in the landed pages -> name of the entity table on disk.
ENTITY_TABLES = {
    "deals": "deals",
    "organizations": "organizations",
    "activities": "activities",
    "leads": "leads",
    "users": "crm_users",
    "notes": "notes",
}

CURSOR_ENTITIES = ("deals", "organizations", "activities")
OFFSET_ENTITIES = ("leads", "users", "notes")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def stream_source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Folder and reader options to stream the table at ``path``.

    A table stored as a folder of part files streams from that folder; a table
    stored as a single Parquet file streams from its parent folder, filtered to
    that file name.
    """
    path = path.rstrip("/")
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path):
        parent, name = path.rsplit("/", 1)
        return parent, {"pathGlobFilter": name}
    return path, {}
