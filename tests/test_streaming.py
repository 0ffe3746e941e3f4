"""Streaming jobs against their batch counterparts, across a stop and restart.

Landed files are cut from the given tables in arrival order, with late pages
and older versions arriving after newer ones; the first part is processed, the
query stops, the rest lands and a new query on the same checkpoint resumes.
"""

from __future__ import annotations

import glob

from pyspark.sql import Window
from pyspark.sql import functions as F
from dealflow.plans import scorecard
from dealflow.sources import pages as P
from dealflow.sources.tables import read_table
from dealflow.streaming import pages as page_stream
from dealflow.streaming import scorecard as scorecard_stream


def _land(df, landing, parts, order):
    """Append ``df`` to ``landing`` as one file per part, parts taken in ``order`` (arrival order)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(landing)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_page_stream_equals_batch_scan_across_restart(spark, data_dir, scratch):
    pages = read_table(spark, f"{data_dir}/sf0.01", "api_pages")
    # Later pages of a chain arrive before earlier ones.
    late_first = F.col("fetched_at").cast("timestamp").cast("long") - F.col("page_no") * 100000
    ordered = pages.withColumn("_o", late_first)
    first = ordered.where(F.col("page_no") >= 1).drop("_o")
    rest = ordered.where(F.col("page_no") < 1).drop("_o")
    landing, state, ckpt = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ckpt"
    _land(first, landing, 2, late_first)
    _run(page_stream.start_page_stream(spark, landing, state, ckpt, max_files_per_trigger=1))
    assert page_stream.ingested_records(spark, state).count() == 0
    _land(rest, landing, 2, late_first)
    _run(page_stream.start_page_stream(spark, landing, state, ckpt, max_files_per_trigger=1))

    got = page_stream.ingested_records(spark, state)
    expected = P.scan_cursor_pages(pages).unionByName(P.scan_offset_pages(pages))
    key = ["run_id", "entity", "page_no", "record_no", "record_id"]
    assert got.count() == expected.count()
    assert got.select(*key).exceptAll(expected.select(*key)).count() == 0
    assert got.groupBy(*key[:4]).count().where("count > 1").count() == 0
    status = page_stream.current_status(spark, state)
    assert sorted(map(tuple, status.collect())) == sorted(map(tuple, P.extraction_status(pages).collect()))


def test_page_stream_takes_up_only_chains_with_new_pages(spark, data_dir, scratch):
    """A batch tells nothing of chains it has no pages for, and reads only files that hold reached pages."""
    pages = read_table(spark, f"{data_dir}/sf0.1", "api_pages")
    runs = sorted(r[0] for r in pages.select("run_id").distinct().collect())
    landing, state, ckpt = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ckpt"
    for n, run in enumerate(runs[:3]):
        pages.where(F.col("run_id") == run).coalesce(1).write.mode("append").parquet(landing)
        _run(page_stream.start_page_stream(spark, landing, state, ckpt))
        followed = spark.read.parquet(f"{state}/followed/batch_id={n}")
        assert {r[0] for r in followed.select("run_id").distinct().collect()} == {run}
        assert followed.where("file IS NOT NULL").select("file").distinct().count() == 1
    landed = pages.where(F.col("run_id").isin(runs[:3]))
    assert sorted(map(tuple, page_stream.current_status(spark, state).collect())) == sorted(map(tuple, P.extraction_status(landed).collect()))
    expected = P.scan_cursor_pages(landed).unionByName(P.scan_offset_pages(landed))
    assert page_stream.ingested_records(spark, state).exceptAll(expected).count() == 0


def test_scorecard_stream_equals_batch(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    acts, deals = read_table(spark, base, "activities"), read_table(spark, base, "deals")
    orgs, users = read_table(spark, base, "organizations"), read_table(spark, base, "crm_users")
    acts.repartition(3).write.parquet(f"{scratch}/acts")
    deals.repartition(2).write.parquet(f"{scratch}/deals")
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    _run(scorecard_stream.start_scorecard_stream(
        spark, f"{scratch}/acts", acts.schema, f"{scratch}/deals", deals.schema, table, ckpt,
        max_files_per_trigger=1, compact_every=2))
    assert glob.glob(f"{table}/compacted/upto=*")
    got = scorecard_stream.current_scorecard(spark, table, orgs, users)
    expected = scorecard.monthly_scorecard(orgs, acts, deals, users)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
