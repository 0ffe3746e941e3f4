"""Hand-derived scorecard case covering every rule of the scorecard.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dealflow.operators import metrics
from dealflow.plans import scorecard

ORGS = [(1, "Acme"), (1, "Acme"), (2, "Beta"), (2, "Beta SA")]
USERS = [(10, "Ana"), (11, "Bo")]
ACTIVITIES = [
    (1, 1, 10, 100, True, "2024-01-05"),
    (2, 1, 10, None, True, "2024-01-20"),
    (2, 1, 10, None, True, "2024-01-20"),
    (3, 1, 10, 100, False, "2024-01-21"),
    (4, None, 10, 100, True, "2024-01-22"),
    (5, 1, 10, 100, True, "junk"),
    (6, 98, 10, None, True, "2024-01-09"),
    (7, 99, 10, 999, True, "2024-01-09"),
    (8, 1, 11, None, True, "2099-06-01"),
    (9, 1, 10, 100, None, "2024-01-23"),
]
DEALS = [
    (100, 1, 10, "won", "2024-01-02T10:00:00Z", "2024-01-31T23:30:00-03:00"),
    (101, 2, 11, "lost", "2024-01-15T10:00:00Z", "2024-04-01T00:00:00+00:00"),
    (102, 1, 77, "open", "2024-02-10T10:00:00Z", None),
    (103, 1, 10, "won", "2024-01-03T10:00:00Z", None),
    (104, 1, 10, "Won", "2024-01-04T10:00:00Z", "2024-02-05T00:00:00+00:00"),
    (105, 1, None, "lost", "2024-01-05T10:00:00Z", "2024-02-06T00:00:00+00:00"),
]


def _m(y, m):
    return dt.datetime(y, m, 1)


EXPECTED = [
    (_m(2024, 1), 1, "Acme", 10, "Ana", 3, 1, 3, 0, 0),
    (_m(2024, 1), 2, "Beta", 11, "Bo", 0, 0, 1, 0, 0),
    (_m(2024, 1), 2, "Beta SA", 11, "Bo", 0, 0, 1, 0, 0),
    (_m(2024, 1), None, None, 10, "Ana", 1, 0, 0, 0, 0),
    (_m(2024, 1), None, None, 10, "Ana", 1, 1, 0, 0, 0),
    (_m(2024, 2), 1, "Acme", 10, "Ana", 0, 0, 0, 1, 0),
    (_m(2024, 2), 1, "Acme", None, None, 0, 0, 1, 0, 0),
    (_m(2024, 4), 2, "Beta", 11, "Bo", 0, 0, 0, 0, 1),
    (_m(2024, 4), 2, "Beta SA", 11, "Bo", 0, 0, 0, 0, 1),
    (_m(2099, 6), 1, "Acme", 11, "Bo", 1, 0, 0, 0, 0),
]


@pytest.fixture()
def golden(spark):
    orgs = spark.createDataFrame(ORGS, "id bigint, name string")
    users = spark.createDataFrame(USERS, "id bigint, name string")
    acts = spark.createDataFrame(
        ACTIVITIES, "id bigint, org_id bigint, owner_id bigint, deal_id bigint, done boolean, due_date string"
    )
    deals = spark.createDataFrame(
        DEALS, "id bigint, org_id bigint, owner_id bigint, status string, add_time string, close_time string"
    )
    return orgs, acts, deals, users


def test_golden_scorecard_rows_and_order(golden):
    out = scorecard.monthly_scorecard(*golden)
    assert out.columns == scorecard.SCORECARD_COLUMNS
    assert [tuple(r) for r in out.collect()] == EXPECTED
    types = dict(out.dtypes)
    assert types["month"] == "timestamp_ntz" and types["activities_done"] == "bigint"


def test_each_fact_table_empty(spark, golden):
    orgs, acts, deals, users = golden
    no_acts = scorecard.monthly_scorecard(orgs, acts.limit(0), deals, users)
    assert sum(r["activities_done"] for r in no_acts.collect()) == 0
    assert no_acts.count() == 7
    no_deals = scorecard.monthly_scorecard(orgs, acts, deals.limit(0), users)
    assert sum(r["deals_created"] for r in no_deals.collect()) == 0
    both = scorecard.monthly_scorecard(orgs, acts.limit(0), deals.limit(0), users)
    assert both.count() == 0 and both.columns == scorecard.SCORECARD_COLUMNS


def test_missing_columns_contribute_nothing(golden):
    orgs, acts, deals, users = golden
    no_deal_id = scorecard.monthly_scorecard(orgs, acts.drop("deal_id"), deals, users)
    assert sum(r["deal_activities_done"] for r in no_deal_id.collect()) == 0
    no_due = scorecard.monthly_scorecard(orgs, acts.drop("due_date"), deals, users)
    assert sum(r["activities_done"] for r in no_due.collect()) == 0


def test_dimension_without_name_counts_as_empty(golden):
    orgs, acts, deals, users = golden
    out = scorecard.monthly_scorecard(orgs.drop("name"), acts, deals, users)
    rows = out.collect()
    assert all(r["organization_id"] is None and r["organization_name"] is None for r in rows)


def test_every_date_invalid_gives_empty_result(golden):
    orgs, acts, deals, users = golden
    acts = acts.withColumn("due_date", F.lit("junk"))
    deals = deals.withColumn("add_time", F.lit("junk")).withColumn("close_time", F.lit(None).cast("string"))
    assert scorecard.monthly_scorecard(orgs, acts, deals, users).count() == 0


def test_done_as_text_or_number(spark):
    # Made-up rows: a text 'true' is not done, the number 1 is.
    acts = spark.createDataFrame(
        [(1, 1, 10, None, "true", "2024-01-05")],
        "id bigint, org_id bigint, owner_id bigint, deal_id bigint, done string, due_date string",
    )
    assert metrics.count_activities_done(acts).count() == 0
    acts_n = spark.createDataFrame(
        [(1, 1, 10, None, 1, "2024-01-05"), (2, 1, 10, None, 2, "2024-01-05")],
        "id bigint, org_id bigint, owner_id bigint, deal_id bigint, done int, due_date string",
    )
    assert [r["activities_done"] for r in metrics.count_activities_done(acts_n).collect()] == [1]


def test_scorecard_long_sums_back_to_wide(golden):
    _, acts, deals, _ = golden
    wide = metrics.scorecard_by_fact_keys(acts, deals)
    long = metrics.scorecard_long(acts, deals)
    back = long.groupBy(*metrics.KEY).pivot("metric", metrics.METRICS).sum("n").fillna(0)
    assert sorted(map(tuple, back.select(*metrics.KEY, *metrics.METRICS).collect())) == sorted(
        map(tuple, wide.collect())
    )


def test_month_spine_and_earliest_month(golden):
    _, acts, deals, _ = golden
    assert metrics.earliest_month(acts, deals).first()[0] == _m(2024, 1)
    spine = [r[0] for r in metrics.month_spine(acts, deals, "2024-04-15").orderBy("month").collect()]
    assert spine == [_m(2024, 1), _m(2024, 2), _m(2024, 3), _m(2024, 4)]
    assert metrics.month_spine(acts, deals, "2023-12-31").count() == 0


def test_previous_months_are_found_before_idle_months_are_filled_in(spark, capsys):
    # January and February have counts, March follows one, May is past the last month of the spine.
    days = ["2024-01-05", "2024-01-09", "2024-02-03", "2024-05-02"]
    deals = spark.createDataFrame([(i, 5, 7, "open", d) for i, d in enumerate(days)], "id long, org_id long, owner_id long, status string, add_time string")
    activities = spark.createDataFrame([], "id long, org_id long, owner_id long, done boolean, due_date string")
    changes = scorecard.scorecard_month_over_month(activities, deals, "2024-04-15")
    found = {r["month"].month: (r["deals_created"], r["deals_created_prev"], r["deals_created_change"]) for r in changes.collect()}
    assert found == {1: (2, 0, 2), 2: (1, 2, -1), 3: (0, 1, -1), 4: (0, 0, 0), 5: (1, 0, 1)}
    changes.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate") < plan.index("Window")  # the plan's last step comes first
