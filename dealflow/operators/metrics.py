"""The five scorecard counts and the shapes built from them.

Every metric is defined once, as a 0/1 indicator on a fact row keyed by
``(month, org_id, owner_id)``:

* ``activities_done``: an activity whose ``done`` is true, by month of ``due_date``;
* ``deal_activities_done``: the same, when ``deal_id`` is not null;
* ``deals_created``: every deal row, by month of ``add_time``;
* ``deals_won`` / ``deals_lost``: a deal whose status is exactly ``won`` /
  ``lost``, by month of ``close_time``.

Fact rows are never deduplicated. A row whose month, organization or owner is
null is left out of that metric only, so a won deal without a close time still
counts as created. All five counts come from one scan of each fact table and
one aggregate: each deal row yields a creation row and a closing row through
``inline``, and the partial (map-side) aggregate collapses hot keys before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.timestamps import computed_once, coerce_timestamps, current_month, month_sql, month_start, utc_time_sql
from dealflow.operators.filters import is_done, status_is
from dealflow.operators.schemas import ACTIVITY_FACT_COLUMNS, DEAL_FACT_COLUMNS, conform_input

KEY = ["month", "org_id", "owner_id"]
METRICS = [
    "activities_done",
    "deal_activities_done",
    "deals_created",
    "deals_won",
    "deals_lost",
]
ACTIVITY_METRICS = METRICS[:2]
DEAL_METRICS = METRICS[2:]


def _flag(c: Column) -> Column:
    return F.when(c, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def _keyed(df: DataFrame) -> DataFrame:
    # Null months are dropped after aggregating (see sum_metrics), so the time
    # parse is not evaluated twice per row by a pushed-down filter.
    return df.where(F.col("org_id").isNotNull() & F.col("owner_id").isNotNull())


def activity_fact_rows(activities: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per completed activity with a full key, with the two activity indicators and columns ``by``."""
    a = coerce_timestamps(conform_input(activities, ACTIVITY_FACT_COLUMNS), ["due_date"])
    # The month is computed once, as the deal rows' months are, so the later
    # null-key filter reads the parsed month instead of parsing again.
    rows = computed_once(a.where(is_done()), {"month": month_start("due_date")}).select(
        "month",
        F.col("org_id").cast("bigint").alias("org_id"),
        F.col("owner_id").cast("bigint").alias("owner_id"),
        F.lit(1).cast("bigint").alias("activities_done"),
        _flag(F.col("deal_id").isNotNull()).alias("deal_activities_done"),
        *[F.lit(0).cast("bigint").alias(m) for m in DEAL_METRICS],
        *by,
    )
    return _keyed(rows)


def deal_fact_rows(deals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """A creation row for every deal and a closing row for every won or lost deal, with columns ``by``."""
    d = coerce_timestamps(conform_input(deals, DEAL_FACT_COLUMNS), ["add_time", "close_time"])
    won, lost = status_is("won"), status_is("lost")
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    created = F.struct(
        month_start("add_time").alias("month"),
        one.alias("deals_created"),
        zero.alias("deals_won"),
        zero.alias("deals_lost"),
    )
    closed = F.struct(
        F.when(won | lost, month_start("close_time")).alias("month"),
        zero.alias("deals_created"),
        _flag(won).alias("deals_won"),
        _flag(lost).alias("deals_lost"),
    )
    rows = d.select(
        F.col("org_id").cast("bigint").alias("org_id"),
        F.col("owner_id").cast("bigint").alias("owner_id"),
        F.inline(F.array(created, closed)),
        *by,
    ).select(
        "month",
        "org_id",
        "owner_id",
        *[zero.alias(m) for m in ACTIVITY_METRICS],
        *DEAL_METRICS,
        *by,
    )
    return _keyed(rows)


def fact_rows(activities: DataFrame, deals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Contributing fact rows of both tables with the five indicators (null months still present)."""
    return activity_fact_rows(activities, by).unionByName(deal_fact_rows(deals, by))


def sum_metrics(rows: DataFrame, keys: list[str], metrics: list[str] = METRICS) -> DataFrame:
    """Sum indicator or count columns per key (each metric 0 where it has no rows).

    Groups with a null key are dropped, so a null month never forms a row.
    """
    summed = rows.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics])
    return fill_zero(summed, metrics).dropna(subset=keys)


def fill_zero(df: DataFrame, metrics: list[str] = METRICS) -> DataFrame:
    """Null metrics replaced by 0."""
    return df.fillna(0, subset=[m for m in metrics if m in df.columns])


def scorecard_by_fact_keys(activities: DataFrame, deals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The five counts per month and raw ``org_id`` and ``owner_id``; every row has a positive total.

    Facts that differ in a column of ``by`` are counted apart.
    """
    return sum_metrics(fact_rows(activities, deals, by), [*KEY, *by])


def _count_one(rows: DataFrame, metric: str) -> DataFrame:
    counted = rows.where(F.col(metric) > 0).groupBy(*KEY).agg(F.count(F.lit(1)).alias(metric))
    return counted.dropna(subset=KEY)


def closed_deal_rows(deals: DataFrame, *statuses: str) -> DataFrame:
    """Month of closing, organization, owner and status of the deals closed with one of the statuses."""
    closed = conform_input(deals, DEAL_FACT_COLUMNS).where(F.col("status").isin(*statuses))
    rows = computed_once(coerce_timestamps(closed, ["close_time"]), {"month": month_start("close_time")})
    keys = [F.col(k).cast("bigint").alias(k) for k in ("org_id", "owner_id")]
    return rows.select("month", *keys, "status").dropna(subset=KEY)


def _count_closed(deals: DataFrame, status: str) -> DataFrame:
    return closed_deal_rows(deals, status).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))


def count_activities_done(activities: DataFrame) -> DataFrame:
    """Completed activities per month of due date, organization and owner."""
    return _count_one(activity_fact_rows(activities), "activities_done")


def count_deal_activities_done(activities: DataFrame) -> DataFrame:
    """Completed activities tied to a deal per month of due date, organization and owner."""
    return _count_one(activity_fact_rows(activities), "deal_activities_done")


def count_deals_created(deals: DataFrame) -> DataFrame:
    """Deals of any status per month of creation, organization and owner."""
    return _count_one(deal_fact_rows(deals), "deals_created")


def count_deals_won(deals: DataFrame) -> DataFrame:
    """Deals whose status is exactly ``won`` per month of closing, organization and owner."""
    return _count_closed(deals, "won").withColumnRenamed("n", "deals_won")


def count_deals_lost(deals: DataFrame) -> DataFrame:
    """Deals whose status is exactly ``lost`` per month of closing, organization and owner."""
    return _count_closed(deals, "lost").withColumnRenamed("n", "deals_lost")


def scorecard_long(activities: DataFrame, deals: DataFrame) -> DataFrame:
    """The five counts stacked as one row per metric and key with a positive count."""
    wide = scorecard_by_fact_keys(activities, deals)
    stacked = wide.select(
        *KEY,
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("n")) for m in METRICS])
        ),
    )
    return stacked.where(F.col("n") > 0).select("metric", *KEY, "n")


def union_dates(activities: DataFrame, deals: DataFrame) -> DataFrame:
    """Activity due dates and deal creation and closing times in one column, duplicates kept."""
    a = coerce_timestamps(conform_input(activities, ACTIVITY_FACT_COLUMNS), ["due_date"])
    d = coerce_timestamps(conform_input(deals, DEAL_FACT_COLUMNS), ["add_time", "close_time"])
    dates = a.select(F.lit("activity_due").alias("source"), F.col("due_date").alias("ts")).unionByName(
        d.select(
            F.inline(
                F.array(
                    F.struct(F.lit("deal_add").alias("source"), F.col("add_time").alias("ts")),
                    F.struct(F.lit("deal_close").alias("source"), F.col("close_time").alias("ts")),
                )
            )
        )
    )
    return dates.where(F.col("ts").isNotNull())


def earliest_month(activities: DataFrame, deals: DataFrame) -> DataFrame:
    """The first month among all due dates and deal creation and closing times (null when none)."""
    return union_dates(activities, deals).agg(month_start(F.min("ts")).alias("earliest_month"))


def month_spine(activities: DataFrame, deals: DataFrame, as_of: str | Column) -> DataFrame:
    """Every month from :func:`earliest_month` to the month of ``as_of`` inclusive."""
    lo = earliest_month(activities, deals).select(F.col("earliest_month").cast("date").alias("lo"))
    hi = current_month(as_of)
    months = F.when(
        F.col("lo").isNotNull() & (F.col("lo") <= hi),
        F.sequence(F.col("lo"), hi, F.expr("INTERVAL 1 MONTH")),
    )
    return lo.select(F.explode(months.cast("array<timestamp_ntz>")).alias("month"))


# DuckDB SQL stating what the queries above return, over tables registered as
# views under their names; used to check the Spark plans.
_T = utc_time_sql
_M = month_sql

FACT_ROWS_SQL = f"""
SELECT {_M('due_date')} AS month, org_id, owner_id,
       1 AS activities_done, CASE WHEN deal_id IS NOT NULL THEN 1 ELSE 0 END AS deal_activities_done,
       0 AS deals_created, 0 AS deals_won, 0 AS deals_lost
FROM activities WHERE done
UNION ALL
SELECT {_M('add_time')}, org_id, owner_id, 0, 0, 1, 0, 0 FROM deals
UNION ALL
SELECT {_M('close_time')}, org_id, owner_id, 0, 0, 0,
       CASE WHEN status = 'won' THEN 1 ELSE 0 END, CASE WHEN status = 'lost' THEN 1 ELSE 0 END
FROM deals WHERE status IN ('won', 'lost')
"""

SCORECARD_BY_FACT_KEYS_SQL = f"""
SELECT month, org_id, owner_id,
       CAST(sum(activities_done) AS BIGINT) AS activities_done,
       CAST(sum(deal_activities_done) AS BIGINT) AS deal_activities_done,
       CAST(sum(deals_created) AS BIGINT) AS deals_created,
       CAST(sum(deals_won) AS BIGINT) AS deals_won,
       CAST(sum(deals_lost) AS BIGINT) AS deals_lost
FROM ({FACT_ROWS_SQL}) f
WHERE month IS NOT NULL AND org_id IS NOT NULL AND owner_id IS NOT NULL
GROUP BY month, org_id, owner_id
"""


def _count_sql(table: str, time_col: str, where: str, name: str) -> str:
    return f"""
SELECT month, org_id, owner_id, count(*) AS {name}
FROM (SELECT {_M(time_col)} AS month, org_id, owner_id FROM {table} WHERE {where}) t
WHERE month IS NOT NULL AND org_id IS NOT NULL AND owner_id IS NOT NULL
GROUP BY month, org_id, owner_id
"""


COUNT_ACTIVITIES_DONE_SQL = _count_sql("activities", "due_date", "done", "activities_done")
COUNT_DEAL_ACTIVITIES_DONE_SQL = _count_sql(
    "activities", "due_date", "done AND deal_id IS NOT NULL", "deal_activities_done"
)
COUNT_DEALS_CREATED_SQL = _count_sql("deals", "add_time", "true", "deals_created")
COUNT_DEALS_WON_SQL = _count_sql("deals", "close_time", "status = 'won'", "deals_won")
COUNT_DEALS_LOST_SQL = _count_sql("deals", "close_time", "status = 'lost'", "deals_lost")

SCORECARD_LONG_SQL = f"""
SELECT metric, month, org_id, owner_id, CAST(n AS BIGINT) AS n
FROM (UNPIVOT ({SCORECARD_BY_FACT_KEYS_SQL}) ON activities_done, deal_activities_done, deals_created,
      deals_won, deals_lost INTO NAME metric VALUE n)
WHERE n > 0
"""

UNION_DATES_SQL = f"""
SELECT 'activity_due' AS source, {_T('due_date')} AS ts FROM activities WHERE {_T('due_date')} IS NOT NULL
UNION ALL
SELECT 'deal_add', {_T('add_time')} FROM deals WHERE {_T('add_time')} IS NOT NULL
UNION ALL
SELECT 'deal_close', {_T('close_time')} FROM deals WHERE {_T('close_time')} IS NOT NULL
"""

EARLIEST_MONTH_SQL = f"SELECT date_trunc('month', min(ts)) AS earliest_month FROM ({UNION_DATES_SQL}) d"

# The extraction date: the day of the latest parsed update time of deals and activities.
EXTRACTION_DATE_SQL = f"""
(SELECT CAST(max({_T('update_time')}) AS DATE)
 FROM (SELECT update_time FROM deals UNION ALL SELECT update_time FROM activities) u)
"""

MONTH_SPINE_SQL = f"""
SELECT CAST(m AS TIMESTAMP) AS month
FROM (SELECT unnest(generate_series(CAST(lo AS DATE), CAST(date_trunc('month', {EXTRACTION_DATE_SQL}) AS DATE),
                                    INTERVAL 1 MONTH)) AS m
      FROM ({EARLIEST_MONTH_SQL.replace('earliest_month', 'lo')}) e
      WHERE lo IS NOT NULL AND lo <= date_trunc('month', {EXTRACTION_DATE_SQL}))
"""
