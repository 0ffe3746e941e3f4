"""The monthly scorecard and the reports derived from its counts.

Plan of :func:`monthly_scorecard`: one scan of each fact table feeds one
aggregate (partial then final) keyed by ``(month, org_id, owner_id)``; only the
aggregated rows, far fewer than the facts, are joined to the two small
dimensions and sorted. Aggregating before joining is what keeps unknown
organizations and owners as separate rows with null names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.timestamps import current_month
from dealflow.operators.dimensions import join_organizations, join_users
from dealflow.operators.metrics import (
    closed_deal_rows,
    EXTRACTION_DATE_SQL,
    KEY,
    METRICS,
    MONTH_SPINE_SQL,
    SCORECARD_BY_FACT_KEYS_SQL,
    earliest_month,
    scorecard_by_fact_keys,
)

SCORECARD_COLUMNS = [
    "month",
    "organization_id",
    "organization_name",
    "user_id",
    "user_name",
    *METRICS,
]

# Spreadsheet labels of the scorecard columns, in column order.
SCORECARD_LABELS = {
    "month": "MesAño",
    "organization_id": "OrganizationID",
    "organization_name": "Organization Name",
    "user_id": "userId",
    "user_name": "UserName",
    "activities_done": "Actividad Total",
    "deal_activities_done": "Actividad Negocios",
    "deals_created": "Negocios creados",
    "deals_won": "Negocios ganados",
    "deals_lost": "Negocios perdidos",
}

# Row order of the published scorecard: month, organization and user ascending,
# nulls last, ties broken by the raw fact keys and then by the names.
def scorecard_order() -> list[Column]:
    return [
        F.col("month").asc_nulls_last(),
        F.col("organization_id").asc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("org_id").asc_nulls_last(),
        F.col("owner_id").asc_nulls_last(),
        F.col("organization_name").asc_nulls_last(),
        F.col("user_name").asc_nulls_last(),
    ]


def named_scorecard(
    organizations: DataFrame, activities: DataFrame, deals: DataFrame, users: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Scorecard rows with names attached, still carrying the raw keys ``org_id`` and ``owner_id``.

    There is one scorecard for each set of values in the columns ``by``, which all four tables have.
    """
    counts = scorecard_by_fact_keys(activities, deals, by)
    named = join_users(join_organizations(counts, organizations, by=by), users, by=by)
    return named.select(*SCORECARD_COLUMNS, "org_id", "owner_id", *by)


def monthly_scorecard(
    organizations: DataFrame, activities: DataFrame, deals: DataFrame, users: DataFrame
) -> DataFrame:
    """The ten-column monthly scorecard, in published row order."""
    return named_scorecard(organizations, activities, deals, users).orderBy(*scorecard_order()).select(
        *SCORECARD_COLUMNS
    )


def sort_scorecard(named: DataFrame) -> DataFrame:
    """Order rows of :func:`named_scorecard` (or a table read back from it) for publishing."""
    return named.orderBy(*scorecard_order()).select(*SCORECARD_COLUMNS)


def owner_monthly_totals(activities: DataFrame, deals: DataFrame) -> DataFrame:
    """The five counts per month and owner, summed over organizations."""
    by_key = scorecard_by_fact_keys(activities, deals)
    return by_key.groupBy("month", "owner_id").agg(*[F.sum(m).cast("bigint").alias(m) for m in METRICS])


def organization_monthly_totals(activities: DataFrame, deals: DataFrame) -> DataFrame:
    """The five counts per month and organization, summed over owners."""
    by_key = scorecard_by_fact_keys(activities, deals)
    return by_key.groupBy("month", "org_id").agg(*[F.sum(m).cast("bigint").alias(m) for m in METRICS])


def dense_monthly_scorecard(activities: DataFrame, deals: DataFrame, as_of: str | Column) -> DataFrame:
    """Counts for every spine month and every organization-owner pair, zero where idle.

    The pair's own rows after ``as_of`` are kept as they are.
    """
    return _every_month(scorecard_by_fact_keys(activities, deals), METRICS, activities, deals, as_of)


def _every_month(by_key: DataFrame, counts: list[str], activities: DataFrame, deals: DataFrame, as_of: str | Column) -> DataFrame:
    """``by_key`` with a row of zero ``counts`` for every spine month that an organization-owner pair has no row for.

    The counts are computed once; a second aggregate gathers each pair's rows
    (at most one per calendar month, however many facts the pair has). Each
    pair then adds its zero rows, from the earliest month (a scalar subquery)
    to ``as_of``. The facts are scanned and shuffled once for the counts, and
    the grid never meets a join, a shuffle or a sort.
    """
    held = F.struct(*[F.col(m).cast("bigint").alias(m) for m in counts])
    entry = F.struct(F.col("month"), held.alias("counts"))
    # The grid is far larger than the counts it grows from, so the pairs keep
    # the full shuffle width instead of being coalesced by their small input size.
    width = int(by_key.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_pair = (
        by_key.repartition(width, "org_id", "owner_id")
        .groupBy("org_id", "owner_id")
        .agg(F.collect_list(entry).alias("rows"))
    )
    lo = earliest_month(activities, deals).select(F.col("earliest_month").cast("date").alias("lo")).scalar()
    # Each bound is a column of its own so that its subquery runs once.
    bounded = per_pair.withColumns({"lo": lo, "hi": current_month(as_of)})
    lo, hi = F.col("lo"), F.col("hi")
    spine = F.when(lo.isNotNull() & (lo <= hi), F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).cast(
        "array<timestamp_ntz>"
    )
    with_spine = bounded.withColumn("spine", F.coalesce(spine, F.array().cast("array<timestamp_ntz>")))
    idle = F.array_except(F.col("spine"), F.col("rows.month"))
    # An idle month holds nothing until it is a row of its own.
    nothing = F.lit(None).cast(", ".join(f"{m}: bigint" for m in counts).join(("struct<", ">")))
    months = F.transform(idle, lambda m: F.struct(m.alias("month"), nothing.alias("counts")))
    cells = with_spine.select("org_id", "owner_id", F.inline(F.concat(F.col("rows"), months)))
    return cells.select(*KEY, *[F.coalesce(f"counts.{m}", F.lit(0).cast("bigint")).alias(m) for m in counts])


def scorecard_month_over_month(activities: DataFrame, deals: DataFrame, as_of: str | Column) -> DataFrame:
    """Each count of the dense scorecard beside the previous calendar month's count and the change.

    Only months with counts, and the months right after them, differ from zero. These rows are
    made first, by a window over each organization-owner pair's months with counts; the other
    months are then filled in, so the grid itself is never sorted. A month after ``as_of`` has a
    row only if it has counts.
    """
    before = [f"{m}_prev" for m in METRICS]
    w = Window.partitionBy("org_id", "owner_id").orderBy("month")
    following = F.add_months("month", 1).cast("timestamp_ntz")
    by_key = scorecard_by_fact_keys(activities, deals).withColumns(
        {
            "following": following,
            "adjacent": F.lag("month").over(w) == F.add_months("month", -1).cast("timestamp_ntz"),
            "pauses": F.coalesce(F.lead("month").over(w) != following, F.lit(True)),
            **{p: F.lag(m).over(w) for m, p in zip(METRICS, before, strict=True)},
        }
    )
    zero = F.lit(0).cast("bigint")
    own = F.struct(
        F.col("month"), *METRICS, *[F.coalesce(F.when(F.col("adjacent"), F.col(p)), zero).alias(p) for p in before]
    )
    idle = F.struct(
        F.col("following").alias("month"),
        *[zero.alias(m) for m in METRICS],
        *[F.col(m).alias(p) for m, p in zip(METRICS, before, strict=True)],
    )
    in_spine = F.col("pauses") & (F.col("following") <= current_month(as_of))
    rows = by_key.select("org_id", "owner_id", F.inline(F.when(in_spine, F.array(own, idle)).otherwise(F.array(own))))
    dense = _every_month(rows, [*METRICS, *before], activities, deals, as_of)
    cols = [c for m, p in zip(METRICS, before, strict=True) for c in (F.col(m), F.col(p), (F.col(m) - F.col(p)).alias(f"{m}_change"))]
    return dense.select(*KEY, *cols)


def scorecard_running_totals(activities: DataFrame, deals: DataFrame) -> DataFrame:
    """Cumulative deals created and won and activities done per organization-owner pair over months."""
    by_key = scorecard_by_fact_keys(activities, deals)
    w = Window.partitionBy("org_id", "owner_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return by_key.select(
        *KEY,
        F.sum("deals_created").over(w).cast("bigint").alias("cum_deals_created"),
        F.sum("deals_won").over(w).cast("bigint").alias("cum_deals_won"),
        F.sum("activities_done").over(w).cast("bigint").alias("cum_activities_done"),
    )


def win_rate_by_owner_month(deals: DataFrame) -> DataFrame:
    """Share of closed (won or lost) deals that were won, per owner and month of closing."""
    totals = closed_deal_rows(deals, "won", "lost").groupBy("month", "owner_id").agg(
        F.count_if(F.col("status") == "won").alias("deals_won"), F.count_if(F.col("status") == "lost").alias("deals_lost")
    )
    return totals.withColumn("win_rate", F.col("deals_won") / (F.col("deals_won") + F.col("deals_lost")))


def top_owners_by_wins(deals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` owners with the most won deals in each month of closing (ties by owner id)."""
    wins = closed_deal_rows(deals, "won").groupBy("month", "owner_id").agg(F.count(F.lit(1)).alias("deals_won"))
    w = Window.partitionBy("month").orderBy(F.col("deals_won").desc(), F.col("owner_id").asc())
    ranked = wins.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("month", "rank", "owner_id", "deals_won")


# DuckDB SQL stating what the queries above return (see dealflow.operators.metrics).
MONTHLY_SCORECARD_SQL = f"""
SELECT k.month, o.organization_id, o.organization_name, u.user_id, u.user_name,
       k.activities_done, k.deal_activities_done, k.deals_created, k.deals_won, k.deals_lost
FROM ({SCORECARD_BY_FACT_KEYS_SQL}) k
LEFT JOIN (SELECT DISTINCT id AS organization_id, name AS organization_name FROM organizations) o
       ON k.org_id = o.organization_id
LEFT JOIN (SELECT DISTINCT id AS user_id, name AS user_name FROM crm_users) u
       ON k.owner_id = u.user_id
ORDER BY k.month, o.organization_id NULLS LAST, u.user_id NULLS LAST, k.org_id, k.owner_id
"""

OWNER_MONTHLY_TOTALS_SQL = f"""
SELECT month, owner_id, {', '.join(f'CAST(sum({m}) AS BIGINT) AS {m}' for m in METRICS)}
FROM ({SCORECARD_BY_FACT_KEYS_SQL}) k GROUP BY month, owner_id
"""

ORGANIZATION_MONTHLY_TOTALS_SQL = f"""
SELECT month, org_id, {', '.join(f'CAST(sum({m}) AS BIGINT) AS {m}' for m in METRICS)}
FROM ({SCORECARD_BY_FACT_KEYS_SQL}) k GROUP BY month, org_id
"""

SCORECARD_RUNNING_TOTALS_SQL = f"""
SELECT month, org_id, owner_id,
       CAST(sum(deals_created) OVER w AS BIGINT) AS cum_deals_created,
       CAST(sum(deals_won) OVER w AS BIGINT) AS cum_deals_won,
       CAST(sum(activities_done) OVER w AS BIGINT) AS cum_activities_done
FROM ({SCORECARD_BY_FACT_KEYS_SQL}) k
WINDOW w AS (PARTITION BY org_id, owner_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

WIN_RATE_BY_OWNER_MONTH_SQL = f"""
SELECT month, owner_id, won AS deals_won, lost AS deals_lost, won / (won + lost) AS win_rate
FROM (SELECT month, owner_id, CAST(sum(deals_won) AS BIGINT) AS won, CAST(sum(deals_lost) AS BIGINT) AS lost
      FROM ({SCORECARD_BY_FACT_KEYS_SQL}) k GROUP BY month, owner_id) t
WHERE won + lost > 0
"""

TOP_OWNERS_BY_WINS_SQL = f"""
SELECT month, rank, owner_id, deals_won FROM (
  SELECT month, owner_id, deals_won,
         row_number() OVER (PARTITION BY month ORDER BY deals_won DESC, owner_id) AS rank
  FROM (SELECT month, owner_id, CAST(sum(deals_won) AS BIGINT) AS deals_won
        FROM ({SCORECARD_BY_FACT_KEYS_SQL}) k GROUP BY month, owner_id) t
  WHERE deals_won > 0) r
WHERE rank <= 5
"""

DENSE_MONTHLY_SCORECARD_SQL = f"""
WITH k AS ({SCORECARD_BY_FACT_KEYS_SQL}),
     pairs AS (SELECT DISTINCT org_id, owner_id FROM k),
     spine AS ({MONTH_SPINE_SQL}),
     grid AS (SELECT s.month, p.org_id, p.owner_id FROM pairs p, spine s)
SELECT g.month, g.org_id, g.owner_id,
       {', '.join(f'coalesce(k.{m}, 0) AS {m}' for m in METRICS)}
FROM grid g LEFT JOIN k USING (month, org_id, owner_id)
UNION ALL
SELECT * FROM k WHERE month > date_trunc('month', {EXTRACTION_DATE_SQL})
"""

SCORECARD_MONTH_OVER_MONTH_SQL = f"""
WITH d AS ({DENSE_MONTHLY_SCORECARD_SQL})
SELECT d.month, d.org_id, d.owner_id,
       {', '.join(f'd.{m}, coalesce(p.{m}, 0) AS {m}_prev, d.{m} - coalesce(p.{m}, 0) AS {m}_change' for m in METRICS)}
FROM d LEFT JOIN d p
  ON p.org_id = d.org_id AND p.owner_id = d.owner_id AND p.month = d.month - INTERVAL 1 MONTH
"""
