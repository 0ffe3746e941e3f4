"""Columns and types that readers of the published results rely on."""

from __future__ import annotations

import pytest

from dealflow import jobs

MONEY = "month timestamp_ntz, currency string, deals bigint"
COLUMNS = {
    "union_dates": "source string, ts timestamp_ntz",
    "weighted_open_deal_value": f"{MONEY}, total_value double, weighted_value double, unweighted bigint",
    "won_value_by_month_currency": f"{MONEY}, valued bigint, total_value double",
    "win_rate_by_owner_month": "month timestamp_ntz, owner_id bigint, deals_won bigint, deals_lost bigint, win_rate double",
    "upsert_deal_records": "id bigint, title string, status string, org_id bigint, owner_id bigint, value double, currency string, "
    "add_time timestamp_ntz, update_time timestamp_ntz, close_time timestamp_ntz, from_run boolean",
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_columns(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    assert ", ".join(f"{c} {t}" for c, t in df.dtypes) == COLUMNS[name]


def test_run_ids_stay_text(spark, scratch):
    from dealflow.session import write_and_read

    runs = spark.createDataFrame([("007", 1), ("2026", 2)], "run_id string, n int")
    back = write_and_read(runs, f"{scratch}/runs", partition_by=["run_id"])
    assert sorted((r["run_id"], r["n"]) for r in back.collect()) == [("007", 1), ("2026", 2)]


def test_upsert_loses_no_deal(spark, data_dir):
    deals = spark.read.parquet(f"{data_dir}/sf0.001/deals.parquet").select("id").distinct()
    merged = jobs.upsert_deal_records(spark, f"{data_dir}/sf0.001")
    assert deals.join(merged, "id", "left_anti").count() == 0 and merged.count() == merged.select("id").distinct().count()
