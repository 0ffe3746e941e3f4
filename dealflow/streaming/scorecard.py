"""The monthly scorecard kept current while activities and deals arrive as streams.

The two fact streams feed the same indicator rows as the batch scorecard and
one streaming sum per ``(month, org_id, owner_id)``; names are attached when
the current counts are read, from the dimensions as they are then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators.dimensions import join_organizations, join_users
from dealflow.operators.metrics import KEY, METRICS, activity_fact_rows, deal_fact_rows
from dealflow.plans.scorecard import SCORECARD_COLUMNS, scorecard_order
from dealflow.sources.tables import stream_source
from dealflow.streaming.state import current_rows, start_update_query


def scorecard_counts_stream(activities: DataFrame, deals: DataFrame) -> DataFrame:
    rows = activity_fact_rows(activities).unionByName(deal_fact_rows(deals))
    rows = rows.where(F.col("month").isNotNull())
    return rows.groupBy(*KEY).agg(*[F.sum(m).cast("bigint").alias(m) for m in METRICS])


def start_scorecard_stream(
    spark: SparkSession,
    activities_dir: str,
    activities_schema,
    deals_dir: str,
    deals_schema,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    compact_every: int = 50,
):
    a_dir, a_opts = stream_source(spark, activities_dir)
    d_dir, d_opts = stream_source(spark, deals_dir)
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    a = spark.readStream.schema(activities_schema).options(**a_opts, **limit).parquet(a_dir)
    d = spark.readStream.schema(deals_schema).options(**d_opts, **limit).parquet(d_dir)
    return start_update_query(
        scorecard_counts_stream(a, d), table_dir, checkpoint_dir, available_now, key=KEY, compact_every=compact_every
    )


def current_scorecard(spark: SparkSession, table_dir: str, organizations: DataFrame, users: DataFrame) -> DataFrame:
    counts = current_rows(spark, table_dir, KEY)
    named = join_users(join_organizations(counts, organizations), users)
    return named.orderBy(*scorecard_order()).select(*SCORECARD_COLUMNS)
