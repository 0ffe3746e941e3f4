"""Timestamp and month expressions.

The CRM sends times as text. One strict rule turns that text into a UTC wall
time without zone (``timestamp_ntz``):

* the text must be exactly ``YYYY-MM-DD``, optionally followed by ``T`` or one
  space and ``HH:MM:SS``, optionally ``.`` and 1 to 9 digits, optionally ``Z``
  or a sign and ``HH:MM``;
* no zone means UTC, an offset is subtracted, a date alone is midnight;
* fractions are kept to microseconds, truncated;
* impossible dates or times, surrounding spaces and every other form give null.

Everything is built from JVM-side expressions, so it stays inside whole-stage
code generation, and nothing depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The accepted text forms (see the module docstring).
ISO_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01").cast("date").cast("timestamp_ntz")


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse text by the strict ISO rule into a UTC ``timestamp_ntz`` (null when it fails)."""
    s = _as_column(text)
    ok = s.rlike(ISO_TIME_PATTERN)
    has_time = F.length(s) > 10
    year = F.substring(s, 1, 4).try_cast("int")
    month = F.substring(s, 6, 2).try_cast("int")
    day = F.substring(s, 9, 2).try_cast("int")
    hour = F.when(has_time, F.substring(s, 12, 2).try_cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, F.substring(s, 15, 2).try_cast("int")).otherwise(F.lit(0))
    second = F.when(has_time, F.substring(s, 18, 2).try_cast("int")).otherwise(F.lit(0))
    rest = F.substring(s, 20, 32)
    fraction = F.regexp_extract(rest, r"^[.]([0-9]+)", 1)
    micros = F.rpad(F.substring(fraction, 1, 6), 6, "0").try_cast("int")
    seconds = (second.cast("decimal(8,0)") + micros.cast("decimal(8,0)") / F.lit(1000000)).cast(
        "decimal(8,6)"
    )
    zone = F.regexp_extract(rest, r"(Z|[+-][0-9]{2}:[0-9]{2})\z", 1)
    zone_hours = F.substring(zone, 2, 2).try_cast("int")
    zone_minutes = F.substring(zone, 5, 2).try_cast("int")
    offset_minutes = (
        F.when(zone.isin("", "Z"), F.lit(0))
        .when(F.substring(zone, 1, 1) == "-", -(zone_hours * 60 + zone_minutes))
        .otherwise(zone_hours * 60 + zone_minutes)
    )
    zone_ok = zone.isin("", "Z") | ((zone_hours < 24) & (zone_minutes < 60))
    wall = F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds)
    utc = F.timestamp_add("MINUTE", -offset_minutes, wall)
    return F.when(ok & (second < 60) & (minute < 60) & zone_ok, utc).cast("timestamp_ntz")


def to_utc_ntz(c: Column | str, data_type: T.DataType) -> Column:
    """Turn a column of any supported type into a UTC ``timestamp_ntz``.

    Text goes through :func:`parse_utc_timestamp`; a zoned timestamp becomes its
    UTC wall time without consulting the session time zone; a date becomes its
    midnight; a ``timestamp_ntz`` is returned unchanged, which makes coercion
    idempotent.
    """
    col = _as_column(c)
    if isinstance(data_type, T.TimestampNTZType):
        return col
    if isinstance(data_type, T.TimestampType):
        return F.timestamp_add("MICROSECOND", F.unix_micros(col), _epoch_ntz())
    if isinstance(data_type, T.DateType):
        return col.cast("timestamp_ntz")
    return parse_utc_timestamp(col.cast("string"))


def coerce_timestamps(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Coerce the named columns to UTC ``timestamp_ntz``; absent columns are skipped."""
    types = {f.name: f.dataType for f in df.schema.fields}
    present = {c: to_utc_ntz(c, types[c]) for c in cols if c in types}
    return df.withColumns(present) if present else df


def month_bucket(ts: Column | str) -> Column:
    """Calendar month of a ``timestamp_ntz`` as the date of its first day."""
    return F.trunc(_as_column(ts).cast("date"), "MM")


def month_start(ts: Column | str) -> Column:
    """Midnight of the first day of the UTC month of a ``timestamp_ntz``."""
    return month_bucket(ts).cast("timestamp_ntz")


def as_date(day: str | Column) -> Column:
    """A date given as ``YYYY-MM-DD`` text or as a column (for example a scalar subquery)."""
    return F.lit(day).cast("date") if isinstance(day, str) else day.cast("date")


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added, each evaluated once per row.

    Catalyst inlines a projected expression into every filter placed above it,
    so filtering on a parsed time would parse the text a second time. Adding
    the columns through a one-element generator makes them values that later
    filters and aggregates read instead of recompute.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def midnight(day: str | Column) -> Column:
    """Midnight of a date, as ``timestamp_ntz``."""
    return as_date(day).cast("timestamp_ntz")


def current_month(as_of: str | Column | None = None) -> Column:
    """First day of the month of ``as_of`` (a date) or of today in UTC."""
    if as_of is not None:
        day = as_date(as_of)
    else:
        day = to_utc_ntz(F.current_timestamp(), T.TimestampType()).cast("date")
    return F.trunc(day, "MM")


def utc_time_sql(c: str) -> str:
    """The same parse rule written as DuckDB SQL over text column ``c``, for cross-checking."""
    rest = f"substr({c}, 20)"
    zone = f"regexp_extract({rest}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', 1)"
    has_time = f"length({c}) > 10"

    def part(start: int) -> str:
        return f"(CASE WHEN {has_time} THEN CAST(substr({c}, {start}, 2) AS INTEGER) ELSE 0 END)"

    hour, minute, second = part(12), part(15), part(18)
    micros = f"CAST(rpad(substr(regexp_extract({rest}, '^[.]([0-9]+)', 1), 1, 6), 6, '0') AS INTEGER)"
    zh = f"TRY_CAST(substr({zone}, 2, 2) AS INTEGER)"
    zm = f"TRY_CAST(substr({zone}, 5, 2) AS INTEGER)"
    offset = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 WHEN substr({zone}, 1, 1) = '-' "
        f"THEN -({zh} * 60 + {zm}) ELSE {zh} * 60 + {zm} END)"
    )
    zone_ok = f"({zone} IN ('', 'Z') OR ({zh} < 24 AND {zm} < 60))"
    pattern = (
        "'[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?)?'"
    )
    return (
        f"(CASE WHEN regexp_full_match({c}, {pattern}) AND {hour} < 24 AND {minute} < 60 AND {second} < 60 "
        f"AND {zone_ok} THEN try_strptime(substr({c}, 1, 10), '%Y-%m-%d') "
        f"+ to_hours({hour}) + to_minutes({minute}) + to_seconds({second}) + to_microseconds({micros}) "
        f"- to_minutes({offset}) END)"
    )


def month_sql(c: str) -> str:
    """DuckDB SQL of the month start of text column ``c`` under the parse rule."""
    return f"date_trunc('month', {utc_time_sql(c)})"
