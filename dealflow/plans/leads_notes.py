"""Lead and note reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.timestamps import computed_once, month_start, parse_utc_timestamp, utc_time_sql
from dealflow.operators.medians import DAY, group_medians


def leads_by_source_month(leads: DataFrame) -> DataFrame:
    """New leads per month of creation and source, each lead id once."""
    month = month_start(parse_utc_timestamp("add_time"))
    rows = computed_once(leads.select("id", "source_name", "is_archived", "add_time"), {"month": month}).where(
        F.col("month").isNotNull()
    )
    return rows.groupBy("month", "source_name").agg(
        F.count_distinct("id").alias("leads"),
        F.count_distinct(F.when(F.col("is_archived") == F.lit(True), F.col("id"))).alias("archived"),
    )


def lead_value_by_currency(leads: DataFrame) -> DataFrame:
    """Open pipeline value of distinct non-archived leads per currency."""
    distinct = leads.dropDuplicates(["id"])
    live = distinct.where((F.col("is_archived") == F.lit(False)) & F.col("value").isNotNull())
    return live.groupBy(F.col("value.currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.col("value.amount")).alias("valued_leads"),
        F.sum(F.col("value.amount")).alias("total_amount"),
    )


def _first_deal_since(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """``leads`` (``person_id``, ``time`` and more) with ``converted``, the person's first deal at or after ``time``.

    A deal of the same day is looked up among that day's deals, any other among the first deals
    of later days. So no task needs more of a person than a day, or one row per day.
    """
    day = F.to_date("time").alias("day")
    deals = deals.select("person_id", "time", day).distinct()
    asked = leads.select("*", day)
    days = deals.groupBy("person_id", "day").agg(F.min("time").alias("first"))
    days = days.unionByName(asked.select("person_id", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("person_id", "day").agg(F.min("first").alias("first"))
    later_days = Window.partitionBy("person_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("person_id", "day", F.min("first").over(later_days).alias("on_later_day"))
    both = asked.withColumn("is_lead", F.lit(True)).unionByName(
        deals.withColumns({"is_lead": F.lit(False), "deal": F.col("time")}), allowMissingColumns=True
    )
    later = Window.partitionBy("person_id", "day").orderBy(F.desc("time"), "is_lead").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("on_day", F.min("deal").over(later)).where("is_lead").join(days, ["person_id", "day"])
    return found.withColumn("converted", F.coalesce("on_day", "on_later_day")).select(*leads.columns, "converted")


def lead_conversion_by_source(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Per lead source: leads, how many led to a deal of the same person, and the median days until then."""
    once = leads.select("id", "source_name", "person_id", parse_utc_timestamp("add_time").alias("time")).dropDuplicates(["id"])
    known = F.col("person_id").isNotNull() & F.col("time").isNotNull()
    made = deals.select("person_id", parse_utc_timestamp("add_time").alias("time")).where(known)
    waits = _first_deal_since(once.where(known), made).where(F.col("converted").isNotNull()).select(
        "source_name", F.timestamp_diff("MICROSECOND", F.col("time"), F.col("converted")).alias("wait")
    )
    counts = once.select("source_name", F.lit(1).alias("lead")).unionByName(waits.select("source_name", F.lit(0).alias("lead")))
    counts = counts.groupBy("source_name").agg(F.sum("lead").alias("leads"), F.count_if(F.col("lead") == 0).alias("converted"))
    medians = group_medians(waits, ["source_name"], "wait").withColumnRenamed("source_name", "source")
    return counts.join(medians, F.col("source_name").eqNullSafe(F.col("source")), "left").select(
        "source_name", "leads", "converted", (F.col("converted") / F.col("leads")).alias("conversion_rate"), (F.col("median") / DAY).alias("median_days")
    )


def notes_per_deal(notes: DataFrame) -> DataFrame:
    """Per deal: note count, total characters (code points) and the latest note time."""
    return (
        notes.where(F.col("deal_id").isNotNull())
        .groupBy("deal_id")
        .agg(
            F.count(F.lit(1)).alias("notes"),
            F.coalesce(F.sum(F.char_length(F.coalesce(F.col("content"), F.lit("")))), F.lit(0))
            .cast("bigint")
            .alias("total_chars"),
            F.max(parse_utc_timestamp("add_time")).alias("last_note"),
        )
    )


# DuckDB SQL stating what the reports above return, used to check the Spark plans.
LEADS_BY_SOURCE_MONTH_SQL = f"""
SELECT date_trunc('month', {utc_time_sql('add_time')}) AS month, source_name, count(DISTINCT id) AS leads,
       count(DISTINCT id) FILTER (WHERE is_archived) AS archived
FROM leads WHERE {utc_time_sql('add_time')} IS NOT NULL GROUP BY 1, 2
"""

LEAD_VALUE_BY_CURRENCY_SQL = """
SELECT value.currency AS currency, count(*) AS leads, count(value.amount) AS valued_leads,
       sum(value.amount) AS total_amount
FROM (SELECT * FROM leads QUALIFY row_number() OVER (PARTITION BY id) = 1) l
WHERE is_archived = false AND value IS NOT NULL GROUP BY 1
"""

NOTES_PER_DEAL_SQL = f"""
SELECT deal_id, count(*) AS notes, CAST(sum(length(coalesce(content, ''))) AS BIGINT) AS total_chars,
       max({utc_time_sql('add_time')}) AS last_note
FROM notes WHERE deal_id IS NOT NULL GROUP BY deal_id
"""

LEAD_CONVERSION_BY_SOURCE_SQL = f"""
WITH l AS (SELECT DISTINCT id, source_name, person_id, {utc_time_sql('add_time')} AS since FROM leads),
d AS (SELECT person_id, {utc_time_sql('add_time')} AS made FROM deals),
c AS (SELECT l.*, (SELECT min(made) FROM d WHERE d.person_id = l.person_id AND made >= since) AS made FROM l)
SELECT source_name, count(*) AS leads, count(made) AS converted, count(made) / count(*) AS conversion_rate,
       median((epoch_us(made) - epoch_us(since)) / 86400000000.0) AS median_days
FROM c GROUP BY source_name
"""
