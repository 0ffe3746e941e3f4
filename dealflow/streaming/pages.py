"""Streaming ingest of landed API pages.

Pages arrive as files in a landing folder, late and out of page order. The state store keeps
a frontier for each chain: the number and request token of the page it waits for, what was
reached so far, and what the envelopes of pages that landed too early say. A micro-batch
takes up only the frontiers of the chains it has pages for, so its work does not grow with
the number of earlier batches.

Each batch writes the pages its chains now reach, and the chains' status, under
``followed/batch_id=N`` of the state folder. It then reads the bodies of those pages from the
landed files that hold them and writes their records under ``records/batch_id=N``. So landed
files must stay where they are until their chains have passed them.

Frontiers and source progress live in the query's checkpoint. A batch that is run again after
a failure starts from the same frontiers and overwrites the same folders: each record lands
exactly once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dealflow.sources.pages import CHAIN, PAGE_KEY, RECORD_COLUMNS, links_onward, page_meta, page_records
from dealflow.sources.tables import stream_source

PAGE_SCHEMA = (
    "run_id string, entity string, page_no bigint, request_token string, body string, fetched_at timestamp_ntz"
)
STATUS_COLUMNS = ["run_id", "entity", "status", "pages_reached", "records", "error"]
STORED_RECORDS = (
    "run_id string, entity string, page_no bigint, record_no bigint, record_id string, record string, batch_id bigint"
)
#: A row names a reached page with records and its file, or, without a page, the status of its chain.
FOLLOWED = (
    "run_id string, entity string, page_no bigint, file string, "
    "status string, pages_reached bigint, records bigint, error string"
)
#: What a chain remembers of a page that has landed but is not reached yet.
WAITING = ["request_token", "expected_next", "usable", "record_count", "links_onward", "error", "file"]


def _status_of(last: dict | None) -> str:
    """The status of a chain by the last page it reached."""
    if last is None:
        return "incomplete"
    if not last["usable"]:
        return "failed"
    return "incomplete" if last["record_count"] and last["links_onward"] else "complete"


def follow_chain(key: tuple, landed: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Move one chain's frontier over the pages that have landed; gives rows of ``FOLLOWED``."""
    next_page, reached, records, last, waiting = state.get if state.exists else (0, 0, 0, "null", "{}")
    last, waiting = json.loads(last), json.loads(waiting)
    for pages in landed:
        for page_no, *page in pages[["page_no", *WAITING]].astype(object).itertuples(index=False):
            if page_no >= next_page:
                waiting[str(page_no)] = {c: None if pd.isna(v) else v for c, v in zip(WAITING, page, strict=True)}
    rows = []
    while (page := waiting.get(str(next_page))) is not None:
        if next_page and (last["expected_next"] is None or last["expected_next"] != page["request_token"]):
            break
        last = waiting.pop(str(next_page))
        if last["usable"] and last["record_count"]:
            rows.append((*key, next_page, last["file"], None, None, None, None))
            records += last["record_count"]
        next_page, reached = next_page + 1, reached + 1
    state.update((next_page, reached, records, json.dumps(last), json.dumps(waiting)))
    error = last["error"] if last and not last["usable"] else None
    rows.append((*key, None, None, _status_of(last), reached, records, error))
    columns = [c.split()[0] for c in FOLLOWED.split(", ")]
    yield pd.DataFrame(rows, columns=columns).astype({c: "Int64" for c in ("page_no", "pages_reached", "records")})


def _write_batch(state_dir: str):
    """``foreachBatch`` handler that stores what the chains reached and the records of those pages."""

    def write(followed: DataFrame, batch_id: int) -> None:
        spark, part = followed.sparkSession, f"batch_id={batch_id}"
        # Written first and read back, for every use of the batch itself would move the frontiers again.
        followed.write.mode("overwrite").parquet(f"{state_dir}/followed/{part}")
        reached = spark.read.schema(FOLLOWED).parquet(f"{state_dir}/followed/{part}").where("page_no IS NOT NULL")
        files = [r["file"] for r in reached.select("file").distinct().collect()]
        landed = spark.read.schema(PAGE_SCHEMA).parquet(*files) if files else spark.createDataFrame([], PAGE_SCHEMA)
        bodies = landed.dropDuplicates(PAGE_KEY).join(reached, PAGE_KEY, "left_semi")
        page_records(bodies).write.mode("overwrite").parquet(f"{state_dir}/records/{part}")

    return write


def start_page_stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the page ingest query over ``landing_dir``; returns the ``StreamingQuery``."""
    folder, options = stream_source(spark, landing_dir)
    reader = spark.readStream.schema(PAGE_SCHEMA).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(folder).withColumn("file", F.col("_metadata.file_path"))
    usable = (F.col("is_json") & F.col("success")).alias("usable")
    meta = page_meta(pages, "file").withColumn("links_onward", links_onward()).select(*PAGE_KEY, usable, *[c for c in WAITING if c != "usable"])
    followed = meta.groupBy(*CHAIN).applyInPandasWithState(
        follow_chain,
        FOLLOWED,
        "next_page bigint, reached bigint, records bigint, last string, waiting string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    writer = followed.writeStream.outputMode("append").foreachBatch(_write_batch(state_dir.rstrip("/")))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every record written so far by the page stream."""
    return spark.read.schema(STORED_RECORDS).parquet(f"{state_dir.rstrip('/')}/records").select(*RECORD_COLUMNS)


def current_status(spark: SparkSession, state_dir: str) -> DataFrame:
    """Latest extraction status per run and entity written by the page stream."""
    followed = spark.read.schema(f"{FOLLOWED}, batch_id bigint").parquet(f"{state_dir.rstrip('/')}/followed")
    latest = followed.where("page_no IS NULL").groupBy(*CHAIN).agg(
        F.max_by(F.struct(*[c for c in STATUS_COLUMNS if c not in CHAIN]), F.col("batch_id")).alias("s")
    )
    return latest.select(*CHAIN, "s.*")
