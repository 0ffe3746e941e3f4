"""Refresh jobs: typed snapshots of the entities, the deal snapshot with hand-kept
columns, and the full refresh of one extraction run.

Every job writes into a folder it is given and creates; it never writes over a
table that the same plan reads.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.timestamps import coerce_timestamps, parse_utc_timestamp
from dealflow.plans.scorecard import MONTHLY_SCORECARD_SQL, SCORECARD_COLUMNS, SCORECARD_LABELS, named_scorecard, scorecard_order
from dealflow.sinks.published import Publication, read_manifest
from dealflow.sinks.snapshots import overwrite_snapshot, stringify, table_row_counts
from dealflow.sources.pages import extraction_status
from dealflow.sources.records import load_entities
from dealflow.sources.tables import ENTITY_TABLES, ENTITY_TIME_COLUMNS
from dealflow.operators.schemas import project_rename
from dealflow.operators.versions import latest_version_any

# Runs whose tables are written by the same jobs.
RUNS_TOGETHER = 500

# Columns of the published deal snapshot kept by hand in the spreadsheet.
HAND_KEPT_COLUMNS = ["comment", "forecast_category", "reviewed_by"]

# Columns of the text export of deals, in order.
DEAL_EXPORT_COLUMNS = [
    "id",
    "title",
    "status",
    "org_id",
    "owner_id",
    "value",
    "currency",
    "add_time",
    "update_time",
    "close_time",
    "expected_close_date",
    "first_won_time",
]


def typed_entity(df: DataFrame, entity: str) -> DataFrame:
    """An entity table with its time columns coerced to UTC ``timestamp_ntz``, other columns unchanged."""
    return coerce_timestamps(df, list(ENTITY_TIME_COLUMNS[entity]))


def overwrite_entity_snapshots(tables: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Publish typed snapshots of the six entity tables under ``target_dir``, replacing old contents.

    Returns one row per table with the row count read back from the snapshot.
    """
    written = {}
    for entity, table in ENTITY_TABLES.items():
        written[table] = overwrite_snapshot(typed_entity(tables[table], entity), f"{target_dir}/{table}")
    return table_row_counts(written)


def refresh_deal_snapshot(deals: DataFrame, published: DataFrame, as_of: str) -> DataFrame:
    """The new deal snapshot: managed columns from the current deals, hand-kept ones carried by id.

    The current deal is the row with the latest update time; when different
    rows tie, the largest row is taken, so the result is repeatable. Ids only
    in the published snapshot are dropped.
    """
    current = latest_version_any(deals, "id", "update_time").select(
        "id",
        "title",
        "status",
        "value",
        "currency",
        "org_id",
        "owner_id",
        parse_utc_timestamp("add_time").alias("add_time"),
        parse_utc_timestamp("close_time").alias("close_time"),
    )
    kept = published.select("id", *HAND_KEPT_COLUMNS)
    return current.join(kept, "id", "left").withColumn(
        "published_at", F.lit(as_of).cast("timestamp_ntz")
    )


def export_deals_text(deals: DataFrame) -> DataFrame:
    """Deals as spreadsheet text: times parsed then rendered, every cell a string, null empty."""
    typed = coerce_timestamps(deals, list(ENTITY_TIME_COLUMNS["deals"]))
    return stringify(typed.select(*DEAL_EXPORT_COLUMNS))


def _publish_runs(pages: DataFrame, run_ids: list[str], target_dir: str, allow_partial: bool) -> DataFrame:
    pages = pages.where(F.col("run_id").isin(run_ids))
    found = {(r["run_id"], r["entity"]): r["status"] for r in extraction_status(pages).collect()}
    out = Publication(pages.sparkSession, target_dir, run_ids)
    typed = {}
    for entity, table in load_entities(pages, tuple(ENTITY_TABLES)).items():
        statuses = [found.get((run, entity), "incomplete") for run in run_ids]
        typed[entity] = out.write(entity, statuses, table, table.columns, allow_partial)
        out.write_text(entity, typed[entity])
    needed = ("organizations", "activities", "deals", "users")
    statuses = ["complete" if all(found.get((run, e)) == "complete" for e in needed) else "skipped" for run in run_ids]
    columns = [*SCORECARD_COLUMNS, "org_id", "owner_id"]
    counted = out.write("scorecard", statuses, named_scorecard(*(typed[e] for e in needed), ["run_id"]), columns, allow_partial)
    # Sorted by range partitions: part files in name order hold the rows in published order.
    ordered = counted.orderBy("version", *scorecard_order())
    out.write_text("scorecard", project_rename(ordered, {"version": "version", **SCORECARD_LABELS}))
    return out.finish()


def full_refresh(pages: DataFrame, run_id: str | None, target_dir: str, allow_partial: bool = False) -> DataFrame:
    """Turn one run's landed pages into six entity snapshots, the scorecard, text exports and a manifest.

    Only entities whose extraction is ``complete`` replace their snapshot under
    ``target_dir``; others keep the earlier one. The scorecard is replaced only when
    deals, activities, organizations and users are all complete. ``allow_partial``
    publishes every table with whatever the run reached. New tables enter service
    together when the manifest is written, which comes last. Without a run nothing is
    published and the result is empty.
    """
    if run_id is None:
        done = read_manifest(pages.sparkSession, target_dir).limit(0)
    else:
        done = _publish_runs(pages, [run_id], target_dir, allow_partial)
    return done.select("run_id", "table_name", "status", "published", "row_count")


def refresh_all_runs(pages: DataFrame, target_dir: str, allow_partial: bool = False) -> DataFrame:
    """Publish every run in turn, oldest first, into one target; returns what was in service after each.

    Up to ``RUNS_TOGETHER`` runs are written by the same jobs and enter service together. Runs
    that the target's manifest already lists are not repeated, so a stopped refresh goes on
    where it was.
    """
    spark = pages.sparkSession
    begun = pages.groupBy("run_id").agg(F.min("fetched_at").alias("begun"))
    finished = read_manifest(spark, target_dir).select("run_id").distinct()
    # Only the names of the runs pass here, a bounded number at a time.
    names = (row["run_id"] for row in begun.join(finished, "run_id", "left_anti").orderBy("begun", "run_id").toLocalIterator())
    for run_ids in batched(names, RUNS_TOGETHER):
        _publish_runs(pages, list(run_ids), target_dir, allow_partial)
    columns = ["run_id", "table_name", "status", "published", "served_run_id", "served_rows"]
    return read_manifest(spark, target_dir).select(*columns)


# DuckDB SQL of the refresh manifest's row counts, used to check the Spark plan.
TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {table}"
        for name, table in [
            ("activities", "activities"),
            ("deals", "deals"),
            ("organizations", "organizations"),
            ("users", "crm_users"),
            ("leads", "leads"),
            ("notes", "notes"),
        ]
    ]
    + [f"SELECT 'scorecard' AS table_name, count(*) AS row_count FROM ({MONTHLY_SCORECARD_SQL}) s"]
)
