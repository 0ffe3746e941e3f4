"""What became of deals over time, from the versions that successive extractions left.

The current deals and the table of earlier versions are read together; the same
version may stand in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.timestamps import coerce_timestamps, midnight, month_start, utc_time_sql
from dealflow.operators.medians import DAY, group_medians
from dealflow.operators.metrics import EXTRACTION_DATE_SQL

VERSION_COLUMNS = ["pipeline_id", "stage_id", "status", "owner_id", "value", "currency"]


def _stacked(deals: DataFrame, earlier: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of both tables: ``id``, ``update_time`` as UTC time and ``columns``."""
    both = [coerce_timestamps(t.select("id", "update_time", *columns), ["update_time"]) for t in (deals, earlier)]
    return both[0].unionByName(both[1])


def _all_versions(deals: DataFrame, earlier: DataFrame, columns: list[str]) -> DataFrame:
    """The different versions in both tables, by ``id``, ``update_time`` as UTC time and ``columns``."""
    return _stacked(deals, earlier, columns).distinct()


def deal_version_history(deals: DataFrame, earlier: DataFrame) -> DataFrame:
    """Every version of every deal with the span in which it was valid.

    ``valid_to`` is the next later time at which the deal changed, null for the
    latest. A version without a readable time comes before all others, and
    versions of one time share a span. Spans are worked out on ids and times
    alone, so the versions themselves never gather by deal.
    """
    versions = _all_versions(deals, earlier, VERSION_COLUMNS).withColumnRenamed("update_time", "valid_from")
    in_time = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    times = versions.select("id", "valid_from").distinct().withColumn("valid_to", F.lead("valid_from").over(in_time))
    v, t = versions.alias("v"), times.alias("t")
    same = F.col("v.id").eqNullSafe(F.col("t.id")) & F.col("v.valid_from").eqNullSafe(F.col("t.valid_from"))
    return v.join(t, same).select("v.id", "v.valid_from", "t.valid_to", *[f"v.{c}" for c in VERSION_COLUMNS])


def deal_stage_transitions(deals: DataFrame, earlier: DataFrame) -> DataFrame:
    """Moves from stage to stage, and the median days that deals had stayed in the stage they left.

    A stay runs from the first version in a stage to the version that leaves it;
    coming back begins a new one. Versions without a readable time are left out.
    """
    versions = _all_versions(deals, earlier, ["pipeline_id", "stage_id"]).where(F.col("update_time").isNotNull())
    in_time = Window.partitionBy("id").orderBy("update_time", "pipeline_id", "stage_id")
    stage = F.struct("pipeline_id", "stage_id")
    entered = versions.withColumn("before", F.lag(stage).over(in_time)).where(~F.col("before").eqNullSafe(stage))
    moves = entered.withColumn("since", F.lag("update_time").over(in_time)).where(F.col("since").isNotNull())
    named = moves.select(
        F.col("before.pipeline_id").alias("from_pipeline_id"),
        F.col("before.stage_id").alias("from_stage_id"),
        F.col("pipeline_id").alias("to_pipeline_id"),
        F.col("stage_id").alias("to_stage_id"),
        F.timestamp_diff("MICROSECOND", F.col("since"), F.col("update_time")).alias("stay"),
    )
    keys = named.columns[:4]
    counts = named.groupBy(F.struct(*keys).alias("key")).agg(F.count(F.lit(1)).alias("moves"))
    medians = group_medians(named, keys, "stay").select(F.struct(*keys).alias("key"), (F.col("median") / DAY).alias("median_days"))
    return counts.join(medians, "key").select("key.*", "moves", "median_days")


def open_pipeline_by_month_end(deals: DataFrame, earlier: DataFrame, as_of: str | Column) -> DataFrame:
    """Deals open at the end of each month up to that of ``as_of``, and their value, per stage and currency.

    A deal keeps the state of its last version of a month until a month with a newer one.
    Each state is spread over its months only after this, and summed before rows are moved.
    """
    columns = ["status", "pipeline_id", "stage_id", "currency", "value"]
    versions = _stacked(deals, earlier, columns).where(F.col("update_time").isNotNull())
    last = F.max(F.struct("update_time", *columns)).alias("state")
    states = versions.groupBy("id", month_start("update_time").alias("since")).agg(last)
    newer = F.lead("since").over(Window.partitionBy("id").orderBy("since"))
    month = F.expr("INTERVAL 1 MONTH")
    until = F.least(newer - month, month_start(midnight(as_of)))
    spans = states.withColumn("until", until).where((F.col("state.status") == "open") & (F.col("since") <= F.col("until")))
    months = spans.select(F.explode(F.sequence("since", "until", month)).alias("month"), "state")
    return months.groupBy("month", "state.pipeline_id", "state.stage_id", "state.currency").agg(
        F.count(F.lit(1)).alias("deals"), F.coalesce(F.sum("state.value"), F.lit(0.0)).alias("total_value")
    )


# DuckDB SQL stating what the reports above return, used to check the Spark plans.
def _versions_sql(columns: str) -> str:
    return " UNION ".join(
        f"SELECT id, {utc_time_sql('update_time')} AS moment, {columns} FROM {table}" for table in ("deals", "deal_versions")
    )


DEAL_VERSION_HISTORY_SQL = f"""
WITH v AS ({_versions_sql("pipeline_id, stage_id, status, owner_id, value, currency")})
SELECT id, moment AS valid_from,
       (SELECT min(later.moment) FROM v later
        WHERE later.id IS NOT DISTINCT FROM v.id AND (v.moment IS NULL OR later.moment > v.moment)) AS valid_to,
       pipeline_id, stage_id, status, owner_id, value, currency
FROM v
"""

# A stay's start is the last version so far whose stage differs from the one before it.
DEAL_STAGE_TRANSITIONS_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY moment, pipeline_id NULLS FIRST, stage_id NULLS FIRST) AS n
           FROM ({_versions_sql("pipeline_id, stage_id")}) u WHERE moment IS NOT NULL),
p AS (SELECT v.*, b.n AS bn, b.pipeline_id AS bp, b.stage_id AS bs,
             b.n IS NULL OR v.pipeline_id IS DISTINCT FROM b.pipeline_id OR v.stage_id IS DISTINCT FROM b.stage_id AS enters
      FROM v LEFT JOIN v b ON b.id IS NOT DISTINCT FROM v.id AND b.n = v.n - 1),
s AS (SELECT *, max(CASE WHEN enters THEN moment END) OVER (
               PARTITION BY id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS since FROM p)
SELECT bp AS from_pipeline_id, bs AS from_stage_id, pipeline_id AS to_pipeline_id, stage_id AS to_stage_id,
       count(*) AS moves, median((epoch_us(moment) - epoch_us(since)) / 86400000000.0) AS median_days
FROM s WHERE enters AND bn IS NOT NULL GROUP BY ALL
"""

# Every month meets every version before its end; the newest of each deal counts.
OPEN_PIPELINE_BY_MONTH_END_SQL = f"""
WITH v AS (SELECT * FROM ({_versions_sql("status, pipeline_id, stage_id, currency, value")}) u WHERE moment IS NOT NULL),
m AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(moment))::timestamp FROM v),
                                    date_trunc('month', {EXTRACTION_DATE_SQL})::timestamp, INTERVAL 1 MONTH)) AS month),
s AS (SELECT m.month, v.*, row_number() OVER (
               PARTITION BY m.month, v.id ORDER BY moment DESC, status DESC NULLS LAST, pipeline_id DESC NULLS LAST,
               stage_id DESC NULLS LAST, currency DESC NULLS LAST, value DESC NULLS LAST) AS n
      FROM m JOIN v ON v.moment < m.month + INTERVAL 1 MONTH)
SELECT month, pipeline_id, stage_id, currency, count(*) AS deals, coalesce(sum(value), 0)::double AS total_value
FROM s WHERE n = 1 AND status = 'open' GROUP BY ALL
"""
