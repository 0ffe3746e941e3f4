"""Distinct organization counts and deal value quantiles per month.

Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary) that
aggregates partially on each partition and merges, so the cost does not
depend on how many rows a month holds.

Distinct organization counts are computed exactly with two aggregates, first
per ``(month, owner, organization)`` and then per ``(month, owner)``, both
partial on each partition. A HyperLogLog++ sketch was tried first, but it
loses single values to register collisions on the small groups these reports
hold (5 organizations estimated as 4), which is far outside a 5% error; the
exact plan shuffles only the distinct key tuples, a few per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.timestamps import computed_once, month_start, parse_utc_timestamp
from dealflow.operators.filters import is_done

# Accuracy of the quantile summary: rank error is about n / accuracy.
QUANTILE_ACCURACY = 10_000


def _done_with_orgs(activities: DataFrame) -> DataFrame:
    month = month_start(parse_utc_timestamp("due_date"))
    done = activities.where(is_done() & F.col("org_id").isNotNull()).select("due_date", "org_id", "owner_id")
    return computed_once(done, {"month": month}).select("month", "org_id", "owner_id")


def approx_active_orgs_per_owner_month(activities: DataFrame) -> DataFrame:
    """Distinct organizations each owner completed activities with, per month."""
    rows = _done_with_orgs(activities).where(F.col("owner_id").isNotNull())
    return _distinct_orgs(rows, ["month", "owner_id"], "active_orgs")


def _distinct_orgs(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    tuples = rows.select(*keys, "org_id").distinct()
    counted = tuples.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias(name))
    return counted.where(F.col("month").isNotNull())


def approx_distinct_contacted_orgs(activities: DataFrame) -> DataFrame:
    """Distinct organizations with any completed activity, per month."""
    return _distinct_orgs(_done_with_orgs(activities), ["month"], "orgs")


def approx_deal_value_quantiles(deals: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile deal value per month of creation; the row count is exact."""
    month = month_start(parse_utc_timestamp("add_time"))
    rows = computed_once(deals.where(F.col("value").isNotNull()).select("add_time", "value"), {"month": month})
    agg = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", 0.5, QUANTILE_ACCURACY).alias("median"),
        F.percentile_approx("value", 0.9, QUANTILE_ACCURACY).alias("p90"),
    )
    return agg.where(F.col("month").isNotNull())
