"""Activity reports: overdue work, completion lag, lateness and type mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.timestamps import (
    computed_once,
    current_month,
    midnight,
    month_sql,
    month_start,
    parse_utc_timestamp,
    utc_time_sql,
)
from dealflow.operators.metrics import EXTRACTION_DATE_SQL
from dealflow.operators.dimensions import join_organizations, join_users
from dealflow.operators.filters import is_done, status_is
from dealflow.operators.versions import LATEST_DEALS_FULL_SQL, latest_deal_versions

_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def overdue_activities(activities: DataFrame, as_of: str | Column) -> DataFrame:
    """Per owner, activities not done whose due date lies before ``as_of``, each id once."""
    open_rows = activities.where(~is_done()).select("id", "owner_id", "due_date")
    open_late = computed_once(open_rows, {"due": parse_utc_timestamp("due_date")}).where(
        F.col("due") < midnight(as_of)
    )
    return open_late.groupBy("owner_id").agg(
        F.count_distinct("id").alias("overdue"), F.min("due").alias("oldest_due")
    )


def activity_completion_lag(activities: DataFrame) -> DataFrame:
    """Hours from due date to marking done, per owner and month of completion."""
    rows = computed_once(
        activities.where(is_done() & F.col("owner_id").isNotNull()).select("owner_id", "due_date", "marked_as_done_time"),
        {"due": parse_utc_timestamp("due_date"), "done_at": parse_utc_timestamp("marked_as_done_time")},
    )
    rows = rows.where(F.col("due").isNotNull() & F.col("done_at").isNotNull())
    lag = F.timestamp_diff("MICROSECOND", F.col("due"), F.col("done_at")) / F.lit(_HOUR_MICROS)
    return (
        rows.select(month_start("done_at").alias("month"), "owner_id", lag.alias("lag"))
        .groupBy("month", "owner_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("lag").alias("avg_lag_hours"),
            F.count_if(F.col("lag") > 24).cast("bigint").alias("late"),
            F.max("lag").alias("max_lag_hours"),
        )
    )


def late_activity_rows(activities: DataFrame) -> DataFrame:
    """Per month of due date, how many rows were added more than 30 and 90 days after it."""
    rows = computed_once(
        activities.select("due_date", "add_time"),
        {"due": parse_utc_timestamp("due_date"), "added": parse_utc_timestamp("add_time")},
    ).where(F.col("due").isNotNull() & F.col("added").isNotNull())
    delay = F.floor(F.timestamp_diff("MICROSECOND", F.col("due"), F.col("added")) / F.lit(_DAY_MICROS))
    return (
        rows.select(month_start("due").alias("month"), delay.cast("bigint").alias("delay_days"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay_days") > 30).cast("bigint").alias("late_30"),
            F.count_if(F.col("delay_days") > 90).cast("bigint").alias("late_90"),
            F.max("delay_days").alias("max_delay_days"),
        )
    )


def activity_type_mix_by_month(activities: DataFrame) -> DataFrame:
    """Activities planned and completed per month of due date and type, each id once."""
    month = month_start(parse_utc_timestamp("due_date"))
    rows = computed_once(activities.select("id", "type", "due_date", is_done().alias("done")), {"month": month}).where(
        F.col("month").isNotNull()
    )
    return rows.groupBy("month", "type").agg(
        F.count_distinct("id").alias("planned"),
        F.count_distinct(F.when(F.col("done"), F.col("id"))).alias("done"),
    )


def enrich_activities_with_names(
    activities: DataFrame, organizations: DataFrame, users: DataFrame
) -> DataFrame:
    """Every activity row with the organization and owner names that would name its scorecard row."""
    base = activities.select(F.col("id").alias("activity_id"), "org_id", "owner_id")
    named = join_users(join_organizations(base, organizations), users)
    return named.select("activity_id", "organization_id", "organization_name", "user_id", "user_name")


def owner_open_workload(deals: DataFrame, activities: DataFrame, as_of: str | Column) -> DataFrame:
    """Per owner: current open deals and distinct activities due from ``as_of`` on and not done."""
    deals_open = latest_deal_versions(deals).where(status_is("open")).select(
        "owner_id", F.lit(1).cast("bigint").alias("open_deals"), F.lit(None).cast("bigint").alias("activity_id")
    )
    upcoming = activities.where(~is_done() & (parse_utc_timestamp("due_date") >= midnight(as_of))).select(
        "owner_id", F.lit(0).cast("bigint").alias("open_deals"), F.col("id").alias("activity_id")
    )
    both = deals_open.unionByName(upcoming)
    return both.groupBy("owner_id").agg(
        F.sum("open_deals").cast("bigint").alias("open_deals"),
        F.count_distinct("activity_id").alias("upcoming"),
    )


def owner_activity_streaks(activities: DataFrame, as_of: str | Column) -> DataFrame:
    """Per owner: months with a completed activity up to ``as_of``, the longest run of consecutive
    such months (its first month, the latest on ties) and the run that ends in the month of ``as_of``.

    Each owner's active months are distinct calendar months, so the window
    that numbers them is bounded by the calendar, not by the facts. Months in
    one run share ``month_index - row_number``.
    """
    done = activities.where(is_done() & F.col("owner_id").isNotNull()).select("owner_id", "due_date")
    months = (
        computed_once(done, {"month": month_start(parse_utc_timestamp("due_date"))})
        .where(F.col("month").isNotNull() & (F.col("month") <= current_month(as_of).cast("timestamp_ntz")))
        .select("owner_id", "month")
        .distinct()
    )
    index = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("owner_id").orderBy("month")
    runs = (
        months.withColumn("run", index - F.row_number().over(w))
        .groupBy("owner_id", "run")
        .agg(F.count(F.lit(1)).alias("length"), F.min("month").alias("first"), F.max("month").alias("last"))
    )
    ends_now = F.col("last") == current_month(as_of).cast("timestamp_ntz")
    return runs.groupBy("owner_id").agg(
        F.sum("length").cast("bigint").alias("active_months"),
        F.max("length").cast("bigint").alias("longest_streak"),
        F.max_by("first", F.struct("length", "first")).alias("longest_streak_start"),
        F.coalesce(F.max(F.when(ends_now, F.col("length"))), F.lit(0)).cast("bigint").alias("current_streak"),
    )


# DuckDB SQL stating what the reports above return, used to check the Spark plans.
_T = utc_time_sql
_AS_OF = f"CAST({EXTRACTION_DATE_SQL} AS TIMESTAMP)"

OVERDUE_ACTIVITIES_SQL = f"""
SELECT owner_id, count(DISTINCT id) AS overdue, min(due) AS oldest_due
FROM (SELECT id, owner_id, {_T('due_date')} AS due FROM activities WHERE NOT coalesce(done, false)) t
WHERE due < {_AS_OF} GROUP BY owner_id
"""

ACTIVITY_COMPLETION_LAG_SQL = f"""
SELECT date_trunc('month', done_at) AS month, owner_id, count(*) AS n, avg(lag) AS avg_lag_hours,
       count(*) FILTER (WHERE lag > 24) AS late, max(lag) AS max_lag_hours
FROM (SELECT owner_id, {_T('marked_as_done_time')} AS done_at,
             (epoch_us({_T('marked_as_done_time')}) - epoch_us({_T('due_date')})) / 3600000000.0 AS lag
      FROM activities WHERE done AND owner_id IS NOT NULL) t
WHERE lag IS NOT NULL GROUP BY 1, 2
"""

LATE_ACTIVITY_ROWS_SQL = f"""
SELECT date_trunc('month', due) AS month, count(*) AS rows,
       count(*) FILTER (WHERE delay_days > 30) AS late_30, count(*) FILTER (WHERE delay_days > 90) AS late_90,
       max(delay_days) AS max_delay_days
FROM (SELECT {_T('due_date')} AS due,
             CAST(floor((epoch_us({_T('add_time')}) - epoch_us({_T('due_date')})) / 86400000000.0) AS BIGINT)
               AS delay_days
      FROM activities) t
WHERE due IS NOT NULL AND delay_days IS NOT NULL GROUP BY 1
"""

ACTIVITY_TYPE_MIX_BY_MONTH_SQL = f"""
SELECT date_trunc('month', {_T('due_date')}) AS month, type, count(DISTINCT id) AS planned,
       count(DISTINCT id) FILTER (WHERE done) AS done
FROM activities WHERE {_T('due_date')} IS NOT NULL GROUP BY 1, 2
"""

ENRICH_ACTIVITIES_WITH_NAMES_SQL = """
SELECT a.id AS activity_id, o.organization_id, o.organization_name, u.user_id, u.user_name
FROM activities a
LEFT JOIN (SELECT DISTINCT id AS organization_id, name AS organization_name FROM organizations) o
       ON a.org_id = o.organization_id
LEFT JOIN (SELECT DISTINCT id AS user_id, name AS user_name FROM crm_users) u ON a.owner_id = u.user_id
"""

OWNER_OPEN_WORKLOAD_SQL = f"""
SELECT owner_id, CAST(sum(open_deals) AS BIGINT) AS open_deals, count(DISTINCT activity_id) AS upcoming
FROM (SELECT owner_id, 1 AS open_deals, NULL::BIGINT AS activity_id FROM {LATEST_DEALS_FULL_SQL} l
      WHERE status = 'open'
      UNION ALL
      SELECT owner_id, 0, id FROM activities
      WHERE NOT coalesce(done, false) AND {_T('due_date')} >= {_AS_OF}) t
GROUP BY owner_id
"""

OWNER_ACTIVITY_STREAKS_SQL = f"""
WITH m AS (
  SELECT DISTINCT owner_id, {month_sql('due_date')} AS month FROM activities
  WHERE done AND owner_id IS NOT NULL),
cut AS (SELECT * FROM m WHERE month IS NOT NULL AND month <= date_trunc('month', {EXTRACTION_DATE_SQL})),
starts AS (
  SELECT c.owner_id, c.month FROM cut c
  WHERE NOT EXISTS (SELECT 1 FROM cut p WHERE p.owner_id = c.owner_id AND p.month = c.month - INTERVAL 1 MONTH)),
runs AS (
  SELECT s.owner_id, s.month AS first,
         (SELECT count(*) FROM cut c WHERE c.owner_id = s.owner_id AND c.month >= s.month
            AND NOT EXISTS (SELECT 1 FROM starts s2 WHERE s2.owner_id = s.owner_id
                            AND s2.month > s.month AND s2.month <= c.month)) AS length
  FROM starts s)
SELECT owner_id, CAST(sum(length) AS BIGINT) AS active_months, CAST(max(length) AS BIGINT) AS longest_streak,
       arg_max(first, (length, first)) AS longest_streak_start,
       CAST(coalesce(max(CASE WHEN first + to_months(CAST(length AS INTEGER) - 1)
                                   = date_trunc('month', {EXTRACTION_DATE_SQL}) THEN length END), 0) AS BIGINT)
         AS current_streak
FROM runs GROUP BY owner_id
"""
