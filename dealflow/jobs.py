"""Runnable jobs: each takes a Spark session and the folder holding the tables.

The folder holds one Parquet table per entity (``activities``, ``deals``,
``organizations``, ``crm_users``, ``leads``, ``notes``, ``deals_published``,
``api_pages``). Each job reads what it needs, runs one plan and returns the
result as a DataFrame. Jobs whose output is a published table write it first,
to a fresh folder under ``spark.checkpoint.dir``, and return the table read
back from there.

Jobs that take a date (``as_of``) default to the extraction date: the day of
the latest parsed ``update_time`` among deals and activities, evaluated inside
the plan as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow import session
from dealflow.functions.timestamps import coerce_timestamps, parse_utc_timestamp
from dealflow.operators import dimensions, filters, metrics, versions
from dealflow.plans import activities as activity_plans
from dealflow.plans import deals as deal_plans
from dealflow.plans import coercion, deal_history, estimates, leads_notes, organizations, quality, refresh, scorecard, scoring
from dealflow.sinks.snapshots import CSV_OPTIONS, export_text_table
from dealflow.sources import pages as page_source
from dealflow.sources import records
from dealflow.sources.tables import ENTITY_TABLES, ENTITY_TIME_COLUMNS, read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def extraction_date(spark: SparkSession, base_dir: str) -> Column:
    """Date of the latest parsed ``update_time`` among deals and activities, as a scalar subquery."""
    times = _t(spark, base_dir, "deals").select("update_time").unionByName(
        _t(spark, base_dir, "activities").select("update_time")
    )
    return times.agg(F.to_date(F.max(parse_utc_timestamp("update_time")))).scalar()


def _facts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, base_dir, "activities"), _t(spark, base_dir, "deals")


def _entity_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {t: _t(spark, base_dir, t) for t in ENTITY_TABLES.values()}


# Scorecard -------------------------------------------------------------------


def monthly_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the scorecard table and return it in published row order."""
    named = scorecard.named_scorecard(
        _t(spark, base_dir, "organizations"),
        _t(spark, base_dir, "activities"),
        _t(spark, base_dir, "deals"),
        _t(spark, base_dir, "crm_users"),
    )
    counted = session.write_and_read(named, session.fresh_dir(spark, "named_scorecard"))
    published = scorecard.sort_scorecard(counted)
    published.write.parquet(session.fresh_dir(spark, "monthly_scorecard"))
    return published


def scorecard_by_fact_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.scorecard_by_fact_keys(*_facts(spark, base_dir))


def scorecard_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.scorecard_long(*_facts(spark, base_dir))


def count_activities_done(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.count_activities_done(_t(spark, base_dir, "activities"))


def count_deal_activities_done(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.count_deal_activities_done(_t(spark, base_dir, "activities"))


def count_deals_created(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.count_deals_created(_t(spark, base_dir, "deals"))


def count_deals_won(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.count_deals_won(_t(spark, base_dir, "deals"))


def count_deals_lost(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.count_deals_lost(_t(spark, base_dir, "deals"))


def earliest_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.earliest_month(*_facts(spark, base_dir))


def union_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.union_dates(*_facts(spark, base_dir))


def month_spine(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    a, d = _facts(spark, base_dir)
    return metrics.month_spine(a, d, as_of or extraction_date(spark, base_dir))


def dense_monthly_scorecard(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    a, d = _facts(spark, base_dir)
    return scorecard.dense_monthly_scorecard(a, d, as_of or extraction_date(spark, base_dir))


def scorecard_month_over_month(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    a, d = _facts(spark, base_dir)
    return scorecard.scorecard_month_over_month(a, d, as_of or extraction_date(spark, base_dir))


def owner_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecard.owner_monthly_totals(*_facts(spark, base_dir))


def organization_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecard.organization_monthly_totals(*_facts(spark, base_dir))


def scorecard_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecard.scorecard_running_totals(*_facts(spark, base_dir))


def win_rate_by_owner_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecard.win_rate_by_owner_month(_t(spark, base_dir, "deals"))


def top_owners_by_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecard.top_owners_by_wins(_t(spark, base_dir, "deals"))


# Filters and dimensions ------------------------------------------------------

_ACTIVITY_FILTER_COLUMNS = ["id", "org_id", "owner_id", "deal_id", "due_date"]
_DEAL_FILTER_COLUMNS = ["id", "org_id", "owner_id", "status", "close_time"]


def filter_done(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.filter_done(_t(spark, base_dir, "activities")).select(*_ACTIVITY_FILTER_COLUMNS)


def filter_done_with_deal(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.filter_done_with_deal(_t(spark, base_dir, "activities")).select(*_ACTIVITY_FILTER_COLUMNS)


def filter_won_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.filter_status(_t(spark, base_dir, "deals"), "won").select(*_DEAL_FILTER_COLUMNS)


def filter_lost_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.filter_status(_t(spark, base_dir, "deals"), "lost").select(*_DEAL_FILTER_COLUMNS)


def distinct_organizations(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.distinct_organizations(_t(spark, base_dir, "organizations"))


def distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.distinct_users(_t(spark, base_dir, "crm_users"))


def dimension_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.dimension_name_conflicts(_t(spark, base_dir, "organizations"), _t(spark, base_dir, "crm_users"))


def enrich_activities_with_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity_plans.enrich_activities_with_names(
        _t(spark, base_dir, "activities"), _t(spark, base_dir, "organizations"), _t(spark, base_dir, "crm_users")
    )


# Time coercion ---------------------------------------------------------------


def coerce_deal_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return coercion.coerce_deal_timestamps(_t(spark, base_dir, "deals"))


def coerce_activity_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return coercion.coerce_activity_timestamps(_t(spark, base_dir, "activities"))


def coerce_organization_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return coercion.coerce_organization_timestamps(_t(spark, base_dir, "organizations"))


def coerce_lead_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return coercion.coerce_lead_timestamps(_t(spark, base_dir, "leads"))


def coerce_note_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return coercion.coerce_note_timestamps(_t(spark, base_dir, "notes"))


# Deals -----------------------------------------------------------------------


def latest_deal_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.latest_deal_versions(_t(spark, base_dir, "deals"))


def deal_cycle_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return deal_plans.deal_cycle_days(_t(spark, base_dir, "deals"))


def stale_open_deals(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return deal_plans.stale_open_deals(_t(spark, base_dir, "deals"), as_of or extraction_date(spark, base_dir))


def organization_deal_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return deal_plans.organization_deal_funnel(_t(spark, base_dir, "deals"))


def lost_reason_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return deal_plans.lost_reason_summary(_t(spark, base_dir, "deals"))


def stage_open_value_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return deal_plans.stage_open_value_summary(_t(spark, base_dir, "deals"))


def won_value_by_month_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    return deal_plans.won_value_by_month_currency(_t(spark, base_dir, "deals"))


def weighted_open_deal_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return deal_plans.weighted_open_deal_value(_t(spark, base_dir, "deals"))


def deal_value_currency_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    return deal_plans.deal_value_currency_normalized(_t(spark, base_dir, "deals"), _t(spark, base_dir, "exchange_rates"))


def activity_count_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return deal_plans.activity_count_reconciliation(_t(spark, base_dir, "deals"), _t(spark, base_dir, "activities"))


def deal_snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return deal_plans.deal_snapshot_changes(_t(spark, base_dir, "deals"), _t(spark, base_dir, "deals_published"))


def deal_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the history of all deal versions and return it read back."""
    history = deal_history.deal_version_history(_t(spark, base_dir, "deals"), _t(spark, base_dir, "deal_versions"))
    return session.write_and_read(history, session.fresh_dir(spark, "deal_version_history"))


def deal_stage_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return deal_history.deal_stage_transitions(_t(spark, base_dir, "deals"), _t(spark, base_dir, "deal_versions"))


def open_pipeline_by_month_end(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    deals, earlier = _t(spark, base_dir, "deals"), _t(spark, base_dir, "deal_versions")
    return deal_history.open_pipeline_by_month_end(deals, earlier, as_of or extraction_date(spark, base_dir))


def deal_outcome_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.deal_outcome_scoring(_t(spark, base_dir, "deals"), _t(spark, base_dir, "activities"))


# Activities, leads, notes ----------------------------------------------------


def overdue_activities(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return activity_plans.overdue_activities(_t(spark, base_dir, "activities"), as_of or extraction_date(spark, base_dir))


def activity_completion_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity_plans.activity_completion_lag(_t(spark, base_dir, "activities"))


def late_activity_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity_plans.late_activity_rows(_t(spark, base_dir, "activities"))


def activity_type_mix_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity_plans.activity_type_mix_by_month(_t(spark, base_dir, "activities"))


def owner_activity_streaks(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    a = _t(spark, base_dir, "activities")
    return activity_plans.owner_activity_streaks(a, as_of or extraction_date(spark, base_dir))


def owner_open_workload(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    a, d = _facts(spark, base_dir)
    return activity_plans.owner_open_workload(d, a, as_of or extraction_date(spark, base_dir))


def leads_by_source_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return leads_notes.leads_by_source_month(_t(spark, base_dir, "leads"))


def lead_value_by_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    return leads_notes.lead_value_by_currency(_t(spark, base_dir, "leads"))


def lead_conversion_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return leads_notes.lead_conversion_by_source(_t(spark, base_dir, "leads"), _t(spark, base_dir, "deals"))


def notes_per_deal(spark: SparkSession, base_dir: str) -> DataFrame:
    return leads_notes.notes_per_deal(_t(spark, base_dir, "notes"))


def approx_active_orgs_per_owner_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimates.approx_active_orgs_per_owner_month(_t(spark, base_dir, "activities"))


def approx_distinct_contacted_orgs(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimates.approx_distinct_contacted_orgs(_t(spark, base_dir, "activities"))


def approx_deal_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimates.approx_deal_value_quantiles(_t(spark, base_dir, "deals"))


# Data quality ----------------------------------------------------------------


def duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_rows_report(_entity_tables(spark, base_dir))


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_references(_entity_tables(spark, base_dir))


def quarantine_bad_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantine table and return it read back."""
    bad = quality.quarantine_bad_timestamps(_entity_tables(spark, base_dir))
    return session.write_and_read(bad, session.fresh_dir(spark, "quarantine_bad_timestamps"))


def organization_name_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.organization_name_duplicates(_t(spark, base_dir, "organizations"))


# Organizations ---------------------------------------------------------------


def organization_overview(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return organizations.organization_overview(_entity_tables(spark, base_dir), as_of or extraction_date(spark, base_dir))


def merge_duplicate_organizations(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the tables with duplicate organizations merged to a new folder; returns what became of each id."""
    target = target_dir or session.fresh_dir(spark, "merged_organizations")
    return organizations.merge_duplicate_organizations(_entity_tables(spark, base_dir), target)


# Landed pages ----------------------------------------------------------------


def page_envelope_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_source.page_envelope_fields(_t(spark, base_dir, "api_pages"))


def scan_cursor_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_source.scan_cursor_pages(_t(spark, base_dir, "api_pages"))


def scan_offset_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_source.scan_offset_pages(_t(spark, base_dir, "api_pages"))


def extraction_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_source.extraction_status(_t(spark, base_dir, "api_pages"))


def page_fetch_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_source.page_fetch_timeline(_t(spark, base_dir, "api_pages"))


def records_to_table(spark: SparkSession, base_dir: str, entity: str | None = None) -> DataFrame:
    """The reached records of all entities, or of one, as columns."""
    return records.entity_records_table(_t(spark, base_dir, "api_pages"), entity)


def _ingest(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    typed = records.ingest_entity(_t(spark, base_dir, "api_pages"), entity)
    out = session.fresh_dir(spark, f"ingest_{entity}")
    written = session.write_and_read(typed, out, partition_by=["run_id"])
    return written.select(*typed.columns)


def ingest_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest(spark, base_dir, "deals")


def ingest_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest(spark, base_dir, "activities")


def ingest_organizations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest(spark, base_dir, "organizations")


def ingest_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest(spark, base_dir, "users")


def ingest_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest(spark, base_dir, "leads")


def ingest_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest(spark, base_dir, "notes")


def _latest_runs(pages: DataFrame, n: int) -> list[str]:
    """The ``n`` runs that began last, the latest at the end."""
    begun = pages.groupBy("run_id").agg(F.min("fetched_at").alias("t"))
    return [r["run_id"] for r in begun.orderBy(F.desc("t"), F.desc("run_id")).limit(n).collect()][::-1]


def run_diff(
    spark: SparkSession, base_dir: str, run_a: str | None = None, run_b: str | None = None, entity: str = "deals"
) -> DataFrame:
    """Ids added or removed between two runs; by default the two latest runs."""
    pages = _t(spark, base_dir, "api_pages")
    if run_a is None or run_b is None:
        runs = _latest_runs(pages.where(F.col("entity") == entity), 2) or [None]
        run_a, run_b = runs[0], runs[-1]
    return page_source.run_diff(pages, run_a, run_b, entity)


# Publishing ------------------------------------------------------------------


def overwrite_entity_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.overwrite_entity_snapshots(
        _entity_tables(spark, base_dir), session.fresh_dir(spark, "entity_snapshots")
    )


def refresh_deal_snapshot(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Write the refreshed deal snapshot to a new folder and return it read back."""
    deals = _t(spark, base_dir, "deals")
    published_at = as_of or extraction_date(spark, base_dir)
    snap = refresh.refresh_deal_snapshot(deals, _t(spark, base_dir, "deals_published"), published_at)
    return session.write_and_read(snap, session.fresh_dir(spark, "deal_snapshot"))


def export_deals_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the deal text export as CSV and return it read back as text."""
    typed = coerce_timestamps(_t(spark, base_dir, "deals"), list(ENTITY_TIME_COLUMNS["deals"]))
    out = session.fresh_dir(spark, "deals_csv")
    export_text_table(typed.select(*refresh.DEAL_EXPORT_COLUMNS), out)
    back = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(
        ", ".join(f"`{c}` string" for c in refresh.DEAL_EXPORT_COLUMNS)
    ).csv(out)
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in refresh.DEAL_EXPORT_COLUMNS])


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of every table a refresh publishes: the six entities and the scorecard."""
    from dealflow.sinks.snapshots import table_row_counts as counts

    tables = {entity: _t(spark, base_dir, table) for entity, table in ENTITY_TABLES.items()}
    tables["scorecard"] = scorecard.named_scorecard(
        tables["organizations"], tables["activities"], tables["deals"], tables["users"]
    )
    return counts(tables)


def full_refresh(
    spark: SparkSession, base_dir: str, run_id: str | None = None, target_dir: str | None = None, allow_partial: bool = False
) -> DataFrame:
    """Refresh from one run's landed pages (by default the latest run); returns the manifest.

    Name a lasting ``target_dir`` to keep earlier tables in service where the run has gaps;
    without one the tables go to a new folder.
    """
    pages, target = _t(spark, base_dir, "api_pages"), target_dir or session.fresh_dir(spark, "full_refresh")
    run_id = run_id or next(iter(_latest_runs(pages, 1)), None)
    return refresh.full_refresh(pages, run_id, target, allow_partial)


def refresh_all_runs(
    spark: SparkSession, base_dir: str, target_dir: str | None = None, allow_partial: bool = False
) -> DataFrame:
    """Publish every landed run in turn into one target; returns the tables in service after each run."""
    target = target_dir or session.fresh_dir(spark, "refresh_all_runs")
    return refresh.refresh_all_runs(_t(spark, base_dir, "api_pages"), target, allow_partial)


def upsert_deal_records(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Merge the deals of the latest run's landed pages into the typed deal table."""
    pages = _t(spark, base_dir, "api_pages")
    if run_id is None:
        run_id = next(iter(_latest_runs(pages.where(F.col("entity") == "deals"), 1)), None)
    incoming = records.ingest_deals(pages.where(F.col("run_id") == run_id)).drop("run_id", "page_no", "record_no")
    current = coerce_timestamps(_t(spark, base_dir, "deals"), list(ENTITY_TIME_COLUMNS["deals"]))
    merged = versions.upsert_latest(current, incoming, versions.UPSERT_COLUMNS)
    return session.write_and_read(merged, session.fresh_dir(spark, "merged_deals"))


# Streaming -------------------------------------------------------------------


def _table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the landed pages as a stream until caught up; returns every record written."""
    from dealflow.streaming import pages as page_stream

    root = session.fresh_dir(spark, "stream_ingest_pages")
    _run_to_end(page_stream.start_page_stream(spark, _table_path(base_dir, "api_pages"), f"{root}/state", f"{root}/checkpoint"))
    return page_stream.ingested_records(spark, f"{root}/state")


def stream_extraction_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep extraction status current from the page stream; returns the latest status per chain."""
    from dealflow.streaming import pages as page_stream

    root = session.fresh_dir(spark, "stream_extraction_status")
    _run_to_end(page_stream.start_page_stream(spark, _table_path(base_dir, "api_pages"), f"{root}/state", f"{root}/checkpoint"))
    return page_stream.current_status(spark, f"{root}/state")


def stream_latest_deal_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain current deal versions from the deal stream; returns the current table."""
    from dealflow.streaming import deals as deal_stream

    root = session.fresh_dir(spark, "stream_latest_deal_versions")
    schema = _t(spark, base_dir, "deals").schema
    _run_to_end(
        deal_stream.start_latest_deal_stream(
            spark, _table_path(base_dir, "deals"), schema, f"{root}/table", f"{root}/checkpoint"
        )
    )
    return deal_stream.current_deals(spark, f"{root}/table")


def stream_monthly_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep scorecard counts current from the activity and deal streams; returns the named scorecard."""
    from dealflow.streaming import scorecard as scorecard_stream

    root = session.fresh_dir(spark, "stream_monthly_scorecard")
    _run_to_end(
        scorecard_stream.start_scorecard_stream(
            spark,
            _table_path(base_dir, "activities"),
            _t(spark, base_dir, "activities").schema,
            _table_path(base_dir, "deals"),
            _t(spark, base_dir, "deals").schema,
            f"{root}/table",
            f"{root}/checkpoint",
        )
    )
    return scorecard_stream.current_scorecard(
        spark, f"{root}/table", _t(spark, base_dir, "organizations"), _t(spark, base_dir, "crm_users")
    )
