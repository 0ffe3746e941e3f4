"""Deal reports: cycle times, funnels, open pipeline and snapshot changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.timestamps import coerce_timestamps, computed_once, midnight, month_start, parse_utc_timestamp, utc_time_sql
from dealflow.operators.metrics import EXTRACTION_DATE_SQL
from dealflow.operators.filters import status_is
from dealflow.operators.versions import LATEST_DEAL_COLUMNS, LATEST_DEALS_FULL_SQL, latest_deal_versions, latest_versions

_DAY_MICROS = 86_400_000_000


def _days_between(start, end):
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(_DAY_MICROS)


def deal_cycle_days(deals: DataFrame) -> DataFrame:
    """Won deals per month of closing: how many, and the mean and largest days from creation to closing."""
    won = computed_once(
        deals.where(status_is("won")).select("add_time", "close_time"),
        {"added": parse_utc_timestamp("add_time"), "closed": parse_utc_timestamp("close_time")},
    )
    won = won.where(F.col("added").isNotNull() & F.col("closed").isNotNull())
    days = _days_between(F.col("added"), F.col("closed"))
    return (
        won.select(month_start("closed").alias("month"), days.alias("days"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("won_deals"),
            F.avg("days").alias("avg_days"),
            F.max("days").alias("max_days"),
        )
    )


def stale_open_deals(deals: DataFrame, as_of: str | Column) -> DataFrame:
    """Current open deals whose expected close date lies before ``as_of``, with whole days late."""
    day = midnight(as_of)
    current = latest_deal_versions(deals).where(status_is("open"))
    due = computed_once(
        current.select("id", "owner_id", "org_id", F.col("expected_close_date").alias("expected_text")),
        {"expected_close_date": parse_utc_timestamp("expected_text")},
    ).drop("expected_text")
    late = due.where(F.col("expected_close_date") < day)
    return late.withColumn("days_late", F.floor(_days_between(F.col("expected_close_date"), day)).cast("bigint"))


def organization_deal_funnel(deals: DataFrame) -> DataFrame:
    """Per organization: deals created, open, won, lost (rows as stored) and the win rate."""
    agg = (
        deals.where(F.col("org_id").isNotNull())
        .groupBy("org_id")
        .agg(
            F.count(F.lit(1)).alias("created"),
            F.count_if(status_is("open")).cast("bigint").alias("open"),
            F.count_if(status_is("won")).cast("bigint").alias("won"),
            F.count_if(status_is("lost")).cast("bigint").alias("lost"),
        )
    )
    closed = F.col("won") + F.col("lost")
    return agg.withColumn("win_rate", F.when(closed > 0, F.col("won") / closed))


def lost_reason_summary(deals: DataFrame) -> DataFrame:
    """Current lost deals per lost reason, ignoring case and surrounding white space."""
    lost = latest_versions_with(deals, ["lost_reason"]).where(status_is("lost"))
    return _reason_counts(lost)


def _reason_counts(lost: DataFrame) -> DataFrame:
    reason = F.lower(F.regexp_replace(F.col("lost_reason"), r"(?U)^\s+|\s+$", ""))
    return lost.groupBy(reason.alias("reason")).agg(F.count_distinct("id").alias("deals"))


def stage_open_value_summary(deals: DataFrame) -> DataFrame:
    """Current open deals and their value per pipeline, stage and currency."""
    current = latest_deal_versions(deals).where(status_is("open"))
    return current.groupBy("pipeline_id", "stage_id", "currency").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("value").alias("total_value")
    )


def won_value_by_month_currency(deals: DataFrame) -> DataFrame:
    """Won deals per month of closing and currency as stored: rows, rows with a value and their total."""
    won = deals.where(F.col("status") == "won").select("close_time", "currency", "value")
    month = month_start(parse_utc_timestamp("close_time"))
    return (
        computed_once(won, {"month": month})
        .where(F.col("month").isNotNull())
        .groupBy("month", "currency")
        .agg(F.count(F.lit(1)).alias("deals"), F.count("value").alias("valued"), _total(F.col("value")).alias("total_value"))
    )


def weighted_open_deal_value(deals: DataFrame) -> DataFrame:
    """Open deals per expected month of closing and currency: their value, plain and weighted by probability.

    ``unweighted`` counts the deals without a probability, which add nothing to the weighted value.
    """
    month = month_start(parse_utc_timestamp("expected_close_date"))
    return deals.where(F.col("status") == "open").groupBy(month.alias("month"), "currency").agg(
        F.count(F.lit(1)).alias("deals"),
        _total(F.col("value")).alias("total_value"),
        _total(F.col("value") * F.col("probability") / F.lit(100.0)).alias("weighted_value"),
        F.count_if(F.col("probability").isNull()).alias("unweighted"),
    )


def deal_value_currency_normalized(deals: DataFrame, rates: DataFrame) -> DataFrame:
    """Won and open deals per month and status, with their value in the reporting currency.

    Each deal takes its currency's latest rate up to its month. Deals are summed
    per currency first, so rates meet a few rows per month and not the deals.
    """
    time = F.when(F.col("status") == "won", F.col("close_time")).otherwise(F.col("expected_close_date"))
    sums = (
        deals.where(F.col("status").isin("won", "open"))
        .groupBy(month_start(parse_utc_timestamp(time)).alias("month"), "status", "currency")
        .agg(F.count(F.lit(1)).alias("deals"), F.count("value").alias("valued"), _total(F.col("value")).alias("value"))
    )
    usable = (F.col("rate") > 0) & ~F.isnan("rate")
    known = coerce_timestamps(rates, ["month"]).where(usable).groupBy("currency", F.col("month").alias("since")).agg(F.max("rate").alias("rate"))
    s, r = sums.alias("s"), known.alias("r")
    met = s.join(r, (F.col("s.currency") == F.col("r.currency")) & (F.col("r.since") <= F.col("s.month")), "left")
    priced = met.groupBy(*[F.col(f"s.{c}") for c in sums.columns]).agg(F.max_by("r.rate", "r.since").alias("rate"))
    no_rate = F.col("rate").isNull()
    return priced.groupBy("month", "status").agg(
        F.sum("deals").alias("deals"),
        F.sum(F.when(no_rate, 0).otherwise(F.col("valued"))).alias("converted"),
        _total(F.col("value") * F.col("rate")).alias("total_value"),
        F.sum(F.when(no_rate, F.col("valued")).otherwise(0)).alias("missing_rate"),
    )


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0.0))


def latest_versions_with(deals: DataFrame, extra: list[str]) -> DataFrame:
    """Current deals with extra columns of the same winning row."""
    return latest_versions(deals, "id", "update_time").select(*LATEST_DEAL_COLUMNS, *extra)


def activity_count_reconciliation(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Per deal: reported activity counts against the activities actually linked to it."""
    reported = deals.groupBy(F.col("id").alias("deal_id")).agg(
        F.max("activities_count").alias("reported"), F.max("done_activities_count").alias("reported_done")
    )
    per_activity = (
        activities.where(F.col("deal_id").isNotNull())
        .groupBy("deal_id", "id")
        .agg(F.max(F.coalesce(F.col("done") == F.lit(True), F.lit(False))).alias("done"))
    )
    linked = per_activity.groupBy("deal_id").agg(
        F.count(F.lit(1)).alias("linked"), F.count_if("done").cast("bigint").alias("linked_done")
    )
    joined = reported.join(linked, "deal_id", "left").select(
        "deal_id",
        "reported",
        "reported_done",
        F.coalesce("linked", F.lit(0)).cast("bigint").alias("linked"),
        F.coalesce("linked_done", F.lit(0)).cast("bigint").alias("linked_done"),
    )
    matches = F.coalesce(
        (F.col("reported") == F.col("linked")) & (F.col("reported_done") == F.col("linked_done")), F.lit(False)
    )
    return joined.withColumn("matches", matches)


def deal_snapshot_changes(deals: DataFrame, published: DataFrame) -> DataFrame:
    """Deals added, removed or changed in status since the published snapshot."""
    current = latest_deal_versions(deals).select("id", F.col("status").alias("new_status"), F.lit(True).alias("in_new"))
    old = published.select("id", F.col("status").alias("old_status"), F.lit(True).alias("in_old"))
    both = old.join(current, "id", "full")
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_status").eqNullSafe(F.col("new_status")), F.lit("status_changed"))
    )
    return both.select("id", change.alias("change"), "old_status", "new_status").where(F.col("change").isNotNull())


# DuckDB SQL stating what the reports above return, used to check the Spark plans.
_T = utc_time_sql
_LATEST = LATEST_DEALS_FULL_SQL

DEAL_CYCLE_DAYS_SQL = f"""
SELECT date_trunc('month', closed) AS month, count(*) AS won_deals,
       avg((epoch_us(closed) - epoch_us(added)) / 86400000000.0) AS avg_days,
       max((epoch_us(closed) - epoch_us(added)) / 86400000000.0) AS max_days
FROM (SELECT {_T('add_time')} AS added, {_T('close_time')} AS closed FROM deals WHERE status = 'won') t
WHERE added IS NOT NULL AND closed IS NOT NULL GROUP BY 1
"""

STALE_OPEN_DEALS_SQL = f"""
SELECT id, owner_id, org_id, ecd AS expected_close_date,
       CAST(floor((epoch_us(CAST({EXTRACTION_DATE_SQL} AS TIMESTAMP)) - epoch_us(ecd)) / 86400000000.0) AS BIGINT)
         AS days_late
FROM (SELECT id, owner_id, org_id, {_T('expected_close_date')} AS ecd FROM {_LATEST} l WHERE status = 'open') t
WHERE ecd < CAST({EXTRACTION_DATE_SQL} AS TIMESTAMP)
"""

ORGANIZATION_DEAL_FUNNEL_SQL = """
SELECT org_id, count(*) AS created, count(*) FILTER (WHERE status = 'open') AS open,
       count(*) FILTER (WHERE status = 'won') AS won, count(*) FILTER (WHERE status = 'lost') AS lost,
       CASE WHEN count(*) FILTER (WHERE status IN ('won', 'lost')) > 0
            THEN (count(*) FILTER (WHERE status = 'won')) / (count(*) FILTER (WHERE status IN ('won', 'lost')))
       END AS win_rate
FROM deals WHERE org_id IS NOT NULL GROUP BY org_id
"""

LOST_REASON_SUMMARY_SQL = f"""
SELECT lower(regexp_replace(lost_reason, '^\\s+|\\s+$', '', 'g')) AS reason, count(DISTINCT id) AS deals
FROM {_LATEST} l WHERE status = 'lost' GROUP BY 1
"""

STAGE_OPEN_VALUE_SUMMARY_SQL = f"""
SELECT pipeline_id, stage_id, currency, count(*) AS deals, sum(value) AS total_value
FROM {_LATEST} l WHERE status = 'open' GROUP BY ALL
"""

WON_VALUE_BY_MONTH_CURRENCY_SQL = f"""
SELECT date_trunc('month', {_T('close_time')}) AS month, currency, count(*) AS deals, count(value) AS valued,
       coalesce(sum(value), 0) AS total_value
FROM deals WHERE status = 'won' AND {_T('close_time')} IS NOT NULL GROUP BY ALL
"""

WEIGHTED_OPEN_DEAL_VALUE_SQL = f"""
SELECT date_trunc('month', {_T('expected_close_date')}) AS month, currency, count(*) AS deals,
       coalesce(sum(value), 0) AS total_value, coalesce(sum(value * probability / 100.0), 0) AS weighted_value,
       count(*) FILTER (WHERE probability IS NULL) AS unweighted
FROM deals WHERE status = 'open' GROUP BY ALL
"""

ACTIVITY_COUNT_RECONCILIATION_SQL = """
WITH r AS (SELECT id AS deal_id, max(activities_count) AS reported, max(done_activities_count) AS reported_done
           FROM deals GROUP BY id),
     a AS (SELECT deal_id, id, bool_or(coalesce(done, false)) AS done FROM activities
           WHERE deal_id IS NOT NULL GROUP BY deal_id, id),
     l AS (SELECT deal_id, count(*) AS linked, count(*) FILTER (WHERE done) AS linked_done FROM a GROUP BY deal_id)
SELECT r.deal_id, reported, reported_done, coalesce(linked, 0) AS linked, coalesce(linked_done, 0) AS linked_done,
       coalesce(reported = coalesce(linked, 0) AND reported_done = coalesce(linked_done, 0), false) AS matches
FROM r LEFT JOIN l USING (deal_id)
"""

DEAL_SNAPSHOT_CHANGES_SQL = f"""
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'status_changed' END AS change,
       o.status AS old_status, n.status AS new_status
FROM deals_published o FULL JOIN {_LATEST} n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.status IS DISTINCT FROM n.status
"""

DEAL_VALUE_CURRENCY_NORMALIZED_SQL = f"""
WITH d AS (SELECT status, currency, value,
                  date_trunc('month', CASE WHEN status = 'won' THEN {_T('close_time')} ELSE {_T('expected_close_date')} END)
                    AS month
           FROM deals WHERE status IN ('won', 'open')),
r AS (SELECT DISTINCT currency, month, rate FROM exchange_rates WHERE rate > 0 AND NOT isnan(rate)),
j AS (SELECT d.*, r.rate FROM d ASOF LEFT JOIN r ON d.currency = r.currency AND d.month >= r.month)
SELECT month, status, count(*) AS deals, count(value * rate) AS converted, coalesce(sum(value * rate), 0) AS total_value,
       count(CASE WHEN rate IS NULL THEN value END) AS missing_rate
FROM j GROUP BY month, status
"""
