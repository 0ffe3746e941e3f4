"""Publishing: snapshots replace old contents, CSV keeps text exactly, and the
refresh jobs keep hand-kept columns and earlier snapshots as promised.

All rows here are made up for the test.
"""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from dealflow import jobs
from dealflow.plans import refresh
from dealflow.sinks import snapshots as K
from dealflow.sinks.published import served_table


def test_shorter_snapshot_leaves_no_stale_rows(spark, scratch):
    target = f"{scratch}/snap"
    K.overwrite_snapshot(spark.range(10), target)
    back = K.overwrite_snapshot(spark.range(3), target)
    assert sorted(r[0] for r in back.collect()) == [0, 1, 2]


def _read_csv(folder):
    rows = []
    for part in sorted(glob.glob(f"{folder}/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as fh:
            rows.extend(csv.reader(fh))
    return rows


def test_csv_keeps_quotes_newlines_accents_and_spaces(spark, scratch):
    df = spark.createDataFrame(
        [(1, 'say "hi", ok', "línea\nnueva", "  padded  ", None, 2.5, dt.datetime(2024, 1, 31, 23, 30)),
         (2, "", "Ação", "x", True, 12345678.0, None)],
        "id bigint, a string, b string, c string, flag boolean, v double, t timestamp_ntz",
    )
    K.export_text_table(df, f"{scratch}/csv", single_file=True)
    rows = _read_csv(f"{scratch}/csv")
    assert rows[0] == ["id", "a", "b", "c", "flag", "v", "t"]
    assert rows[1] == ["1", 'say "hi", ok', "línea\nnueva", "  padded  ", "", "2.5", "2024-01-31 23:30:00"]
    assert rows[2] == ["2", "", "Ação", "x", "true", "12345678.0", ""]


def test_empty_table_publishes_placeholder(spark, scratch):
    wrote = K.publish_text(spark.range(0), f"{scratch}/empty")
    assert wrote is False
    assert _read_csv(f"{scratch}/empty") == [[K.EMPTY_CELL]]


def test_refresh_managed_columns_carries_by_key(spark):
    old = spark.createDataFrame([(1, "a", "keep"), (2, "b", None), (9, "z", "gone")], "id bigint, title string, comment string")
    new = spark.createDataFrame([(1, "A"), (3, "C")], "id bigint, title string")
    out = {r["id"]: r for r in K.refresh_managed_columns(old, new, "id", ["id", "title"]).collect()}
    assert set(out) == {1, 3} and out[1]["comment"] == "keep" and out[3]["comment"] is None


def test_refresh_deal_snapshot(spark):
    deals = spark.createDataFrame(
        [
            (1, "one", "open", 10.0, "USD", 5, 7, "2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z", None),
            (1, "one", "won", 10.0, "USD", 5, 7, "2024-01-01T00:00:00Z", "2024-03-01T00:00:00Z", "2024-03-01T00:00:00Z"),
            (2, "two", "lost", None, "ARS", None, 7, "junk", None, None),
        ],
        "id bigint, title string, status string, value double, currency string, org_id bigint, owner_id bigint, "
        "add_time string, update_time string, close_time string",
    )
    published = spark.createDataFrame(
        [(1, "Commit ", "Forecast", "ana"), (8, "old", None, None)],
        "id bigint, comment string, forecast_category string, reviewed_by string",
    )
    out = {r["id"]: r for r in refresh.refresh_deal_snapshot(deals, published, "2027-01-07").collect()}
    assert set(out) == {1, 2}
    assert out[1]["status"] == "won" and out[1]["comment"] == "Commit " and out[1]["reviewed_by"] == "ana"
    assert out[1]["close_time"] == dt.datetime(2024, 3, 1) and out[2]["add_time"] is None
    assert out[2]["comment"] is None and out[2]["published_at"] == dt.datetime(2027, 1, 7)


def _page(run, entity, no, token, data, extra=""):
    import json

    body = json.dumps({"success": True, "data": data, **({"additional_data": extra} if extra else {})})
    return (run, entity, no, token, body, dt.datetime(2026, 1, 1))


PAGES = "run_id string, entity string, page_no bigint, request_token string, body string, fetched_at timestamp"


def _run(run, notes, deals=1):
    # Pages made up for the test.
    deal = {"org_id": 5, "owner_id": 7, "status": "won", "add_time": "2024-01-01T00:00:00Z", "close_time": "2024-02-01T00:00:00Z"}
    return [
        _page(run, "deals", 0, None, [{"id": n, **deal} for n in range(deals)]),
        _page(run, "organizations", 0, None, [{"id": 5, "name": "Acme"}]),
        _page(run, "activities", 0, None, [{"id": 3, "org_id": 5, "owner_id": 7, "done": True, "due_date": "2024-01-05"}]),
        _page(run, "users", 0, "0", [{"id": 7, "name": "Ana"}]),
        _page(run, "leads", 0, "0", []),
        _page(run, "notes", 0, "0", notes) if notes is not None else (run, "notes", 0, "0", '{"success":false,"error":"boom"}', dt.datetime(2026, 1, 1)),
    ]


def test_full_refresh_keeps_serving_the_table_of_an_earlier_run(spark, scratch):
    pages = spark.createDataFrame(_run("r1", [{"id": 42}]) + _run("r2", None, deals=2), PAGES)
    target = f"{scratch}/lasting"
    first = {r["table_name"]: r for r in refresh.full_refresh(pages, "r1", target).collect()}
    assert all(r["published"] for r in first.values()) and first["leads"]["row_count"] == 0
    assert first["scorecard"]["status"] == "complete" and first["scorecard"]["row_count"] == 2
    [text] = os.listdir(f"{target}/text/scorecard")
    assert _read_csv(f"{target}/text/scorecard/{text}")[1][:5] == ["2024-01-01 00:00:00", "5", "Acme", "7", "Ana"]
    [text] = os.listdir(f"{target}/text/leads")
    assert _read_csv(f"{target}/text/leads/{text}") == [[K.EMPTY_CELL]]

    second = {r["table_name"]: r for r in refresh.full_refresh(pages, "r2", target).collect()}
    assert second["notes"]["status"] == "failed" and second["notes"]["published"] is False
    assert [r["id"] for r in served_table(spark, target, "notes").collect()] == [42]
    assert served_table(spark, target, "deals").count() == 2


def test_a_refresh_that_stops_halfway_loses_nothing_and_goes_on(spark, scratch, monkeypatch):
    rows = _run("r1", [{"id": 42}]) + _run("r2", None, deals=2)
    pages = spark.createDataFrame(rows, PAGES)
    target = f"{scratch}/stopped"
    refresh.refresh_all_runs(pages.where("run_id = 'r1'"), target)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(refresh, "named_scorecard", stop)
        refresh.refresh_all_runs(pages, target)
    assert served_table(spark, target, "deals").count() == 1
    resumed = sorted(refresh.refresh_all_runs(pages, target).collect())
    assert resumed == sorted(refresh.refresh_all_runs(pages, f"{scratch}/whole").collect())
    served = {(r["run_id"], r["table_name"]): tuple(r[3:]) for r in resumed}
    assert served["r2", "notes"] == (False, "r1", 1) and served["r2", "deals"] == (True, "r2", 2)


def test_many_runs_are_published_by_the_jobs_of_one(spark, scratch):
    rows = [row for n in range(5) for row in _run(f"r{n}", None if n % 2 else [{"id": n}], deals=n + 1)]
    pages = spark.createDataFrame(rows, PAGES)

    def jobs_of(runs, target):
        spark.sparkContext.setJobGroup(target, "publish")
        refresh.refresh_all_runs(runs, target)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(target))

    one, many = jobs_of(pages.where("run_id = 'r0'"), f"{scratch}/one"), jobs_of(pages, f"{scratch}/many")
    assert 0 < many < 2 * one
    served = {(r["run_id"], r["table_name"]): (r["served_run_id"], r["served_rows"]) for r in refresh.refresh_all_runs(pages, f"{scratch}/many").collect()}
    for n in range(5):
        assert served[f"r{n}", "deals"] == (f"r{n}", n + 1) and served[f"r{n}", "notes"] == (f"r{n - n % 2}", 1)
    # Each run has a scorecard of its own, in published order.
    texts = [_read_csv(f"{scratch}/many/text/scorecard/{v}")[1:] for v in os.listdir(f"{scratch}/many/text/scorecard")]
    assert sorted((t[0][0][:7], t[1][0][:7], t[1][8]) for t in texts) == [("2024-01", "2024-02", str(n + 1)) for n in range(5)]


def test_partial_tables_are_published_on_demand(spark, scratch):
    pages = spark.createDataFrame(_run("r1", None)[3:], PAGES)
    assert not served_table(spark, f"{scratch}/partial", "notes")
    found = {r["table_name"]: tuple(r[2:]) for r in refresh.full_refresh(pages, "r1", f"{scratch}/partial", allow_partial=True).collect()}
    assert found["notes"] == ("failed", True, 0) and found["deals"] == ("incomplete", True, 0)
    assert found["scorecard"] == ("skipped", True, 0) and found["users"] == ("complete", True, 1)


def test_export_deals_text(spark):
    deals = spark.createDataFrame(
        [(1, "a,b", "won", 5, None, 0.1 + 0.2, "USD", "2024-01-31T23:30:00-03:00", "x", None, "2024-02-30", "2024-01-31")],
        "id bigint, title string, status string, org_id bigint, owner_id bigint, value double, currency string, "
        "add_time string, update_time string, close_time string, expected_close_date string, first_won_time string",
    )
    row = refresh.export_deals_text(deals).first()
    assert row["id"] == "1" and row["owner_id"] == "" and row["value"] == "0.30000000000000004"
    assert row["add_time"] == "2024-02-01 02:30:00" and row["update_time"] == "" and row["expected_close_date"] == ""
    assert row["first_won_time"] == "2024-01-31 00:00:00" and F is not None


def test_double_text_never_uses_exponents_and_reads_back(spark):
    import random

    import numpy as np

    random.seed(3)
    values = [0.0, 1.0, 3.0, 0.1, 1e-3, 9.99e-4, 1.234567890123456e-5, 1e7, 1.5e7, 12345678.9, 1e21, -2.5e10]
    values += [random.uniform(-1e9, 1e9) for _ in range(500)] + [round(random.uniform(0, 1e6), 2) for _ in range(500)]
    values += [10.0 ** random.randint(-30, 30) * random.random() for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    texts = [r[0] for r in df.select(K.double_text(F.col("v"))).collect()]
    for v, t in zip(values, texts):
        assert "E" not in t and float(t) == v, (v, t)
        if 1e-3 <= abs(v) < 1e7:
            shortest = np.format_float_positional(v, unique=True, trim="-")
            assert t.removesuffix(".0") == shortest, (v, t, shortest)


def test_doubles_take_the_fewest_digits(spark):
    draw = random.Random(3)
    values = [2e23, -2e23, 1e7, 1.5e-7, 9007199254740993.0, 5e-324, 1.7976931348623157e308, 0.0001, 123456789.125]
    values += [draw.uniform(1, 10) * 10.0 ** draw.randint(-30, 30) for _ in range(2000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", K.double_text(F.col("v")).alias("t")).collect()
    for v, text in rows:
        assert "E" not in text and float(text) == v
        assert len(text.replace(".", "").strip("-0")) <= len(repr(v).split("e")[0].replace(".", "").strip("-0")), (v, text)


def test_no_pages_publish_nothing(spark, data_dir, scratch):
    for table in ("api_pages", "deals"):
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
        (rows.limit(0) if table == "api_pages" else rows).write.parquet(f"{scratch}/{table}.parquet")
    assert jobs.full_refresh(spark, scratch).count() == 0 and jobs.run_diff(spark, scratch).count() == 0
    assert jobs.upsert_deal_records(spark, scratch).count() == spark.read.parquet(f"{scratch}/deals.parquet").select("id").distinct().count()
