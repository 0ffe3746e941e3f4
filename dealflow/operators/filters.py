"""Row filters of the scorecard: completed activities and won or lost deals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_done() -> Column:
    """``done`` is exactly true; false and null are not done."""
    return F.coalesce(F.col("done") == F.lit(True), F.lit(False))


def filter_done(activities: DataFrame) -> DataFrame:
    """Completed activities; repeated rows stay repeated."""
    return activities.where(F.col("done"))


def filter_done_with_deal(activities: DataFrame) -> DataFrame:
    """Completed activities tied to a deal, whether or not the deal exists."""
    return activities.where(F.col("done") & F.col("deal_id").isNotNull())


def status_is(status: str) -> Column:
    """Status equals ``status`` exactly: case and spaces matter, null never matches."""
    return F.coalesce(F.col("status") == F.lit(status), F.lit(False))


def filter_status(deals: DataFrame, status: str) -> DataFrame:
    """Deals whose status is exactly ``status`` (``won`` or ``lost``)."""
    return deals.where(F.col("status") == status)


# DuckDB SQL stating what the filters return (over the raw tables), used to check them.
FILTER_DONE_SQL = "SELECT id, org_id, owner_id, deal_id, due_date FROM activities WHERE done"
FILTER_DONE_WITH_DEAL_SQL = (
    "SELECT id, org_id, owner_id, deal_id, due_date FROM activities WHERE done AND deal_id IS NOT NULL"
)
FILTER_WON_DEALS_SQL = "SELECT id, org_id, owner_id, status, close_time FROM deals WHERE status = 'won'"
FILTER_LOST_DEALS_SQL = "SELECT id, org_id, owner_id, status, close_time FROM deals WHERE status = 'lost'"
