"""Entity tables with their text times parsed to UTC ``timestamp_ntz``.

Each entity coerces the time columns it carries (users none); other columns
are copied unchanged and repeated rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealflow.functions.timestamps import coerce_timestamps, utc_time_sql


def _coerce(df: DataFrame, keep: list[str], times: list[str], order: list[str] | None = None) -> DataFrame:
    out = coerce_timestamps(df, times).select(*keep, *times)
    return out.select(*order) if order else out


def coerce_deal_timestamps(deals: DataFrame) -> DataFrame:
    return _coerce(
        deals, ["id", "status"], ["add_time", "update_time", "close_time", "expected_close_date", "first_won_time"]
    )


def coerce_activity_timestamps(activities: DataFrame) -> DataFrame:
    return _coerce(
        activities, ["id", "done", "deal_id"], ["due_date", "add_time", "update_time", "marked_as_done_time"]
    )


def coerce_organization_timestamps(organizations: DataFrame) -> DataFrame:
    return _coerce(organizations, ["id", "name"], ["add_time", "update_time"])


def coerce_lead_timestamps(leads: DataFrame) -> DataFrame:
    """Leads with ``add_time`` and ``update_time`` parsed; ``expected_close_date`` stays text."""
    return _coerce(
        leads, ["id", "expected_close_date"], ["add_time", "update_time"],
        ["id", "add_time", "update_time", "expected_close_date"],
    )


def coerce_note_timestamps(notes: DataFrame) -> DataFrame:
    return _coerce(notes, ["id"], ["add_time", "update_time"])


# DuckDB SQL stating what the coercions return, used to check the Spark expressions.
def _coerce_sql(table: str, keep: list[str], times: list[str], after: list[str] = ()) -> str:
    cols = keep + [f"{utc_time_sql(c)} AS {c}" for c in times] + list(after)
    return f"SELECT {', '.join(cols)} FROM {table}"


COERCE_DEAL_TIMESTAMPS_SQL = _coerce_sql(
    "deals", ["id", "status"], ["add_time", "update_time", "close_time", "expected_close_date", "first_won_time"]
)
COERCE_ACTIVITY_TIMESTAMPS_SQL = _coerce_sql(
    "activities", ["id", "done", "deal_id"], ["due_date", "add_time", "update_time", "marked_as_done_time"]
)
COERCE_ORGANIZATION_TIMESTAMPS_SQL = _coerce_sql("organizations", ["id", "name"], ["add_time", "update_time"])
COERCE_LEAD_TIMESTAMPS_SQL = _coerce_sql("leads", ["id"], ["add_time", "update_time"], ["expected_close_date"])
COERCE_NOTE_TIMESTAMPS_SQL = _coerce_sql("notes", ["id"], ["add_time", "update_time"])
