"""Hot keys: one chain, one deal id, one organization-owner pair or one owner hold most rows.

Each result is compared with a brute-force computation in plain Python, and
the plans are checked to have no window over the hot key. All rows here are
made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from dealflow.operators.metrics import scorecard_by_fact_keys
from dealflow.plans.activities import owner_activity_streaks
from dealflow.plans.scorecard import dense_monthly_scorecard, scorecard_month_over_month
from dealflow.sources import pages as P

METRICS = ["activities_done", "deal_activities_done", "deals_created", "deals_won", "deals_lost"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _chain_pages(hot_pages: int, break_at: int):
    """One long cursor chain broken at ``break_at`` (next page's token does not match), plus small chains."""
    rows = []
    for k in range(hot_pages):
        token = None if k == 0 else (f"c{k}" if k != break_at else "wrong")
        body = {"success": True, "data": [{"id": 1000 * k + j} for j in range(3)],
                "additional_data": {"next_cursor": f"c{k + 1}" if k < hot_pages - 1 else None}}
        rows.append(("hot", "deals", k, token, json.dumps(body)))
    for run in ("a", "b"):
        rows.append((run, "deals", 0, None, json.dumps({"success": True, "data": [{"id": 7}]})))
    return rows


def test_hot_chain_matches_following_it_page_by_page(spark):
    rows = _chain_pages(hot_pages=400, break_at=250)
    random.Random(5).shuffle(rows)
    pages = spark.createDataFrame(rows, "run_id string, entity string, page_no bigint, request_token string, body string")
    got = P.scan_cursor_pages(pages.repartition(7))
    by_chain = {}
    for run, _, page_no, token, body in rows:
        by_chain.setdefault(run, {})[page_no] = (token, json.loads(body))
    expected = []
    for run, chain in by_chain.items():
        k = 0
        while k in chain:
            _, body = chain[k]
            expected += [(run, k, j, str(rec["id"])) for j, rec in enumerate(body["data"])]
            nxt = (body.get("additional_data") or {}).get("next_cursor")
            if not nxt or k + 1 not in chain or chain[k + 1][0] != nxt:
                break
            k += 1
    got_rows = sorted((r["run_id"], r["page_no"], r["record_no"], r["record_id"]) for r in got.collect())
    assert got_rows == sorted(expected)
    assert len([r for r in got_rows if r[0] == "hot"]) == 250 * 3
    assert "Window" not in _plan(got)


def _facts(spark):
    rnd = random.Random(13)
    acts, deals = [], []
    for i in range(6000):
        hot = i % 3 != 0
        org, owner = (1, 1) if hot else (rnd.randint(2, 40), rnd.randint(2, 6))
        due = f"2024-{rnd.randint(1, 12):02d}-{rnd.randint(1, 28):02d}"
        done = rnd.choice([True, False, None])
        acts.append((i, org, owner, rnd.choice([None, 5]), due, done))
    for i in range(3000):
        hot = i % 3 != 0
        org, owner = (1, 1) if hot else (rnd.randint(2, 40), rnd.randint(2, 6))
        add = f"2023-{rnd.randint(6, 12):02d}-10T08:00:00Z"
        status = rnd.choice(["open", "won", "lost", "Won"])
        close = f"2024-{rnd.randint(1, 12):02d}-03T10:00:00+02:00" if status != "open" else None
        deals.append((i, org, owner, status, add, close))
    a = spark.createDataFrame(acts, "id bigint, org_id bigint, owner_id bigint, deal_id bigint, due_date string, done boolean")
    d = spark.createDataFrame(deals, "id bigint, org_id bigint, owner_id bigint, status string, add_time string, close_time string")
    return acts, deals, a, d


def _month(text):
    if text is None:
        return None
    t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return dt.datetime(t.year, t.month, 1)


def _brute_counts(acts, deals):
    counts = {}

    def add(key, metric):
        counts.setdefault(key, dict.fromkeys(METRICS, 0))[metric] += 1

    for _, org, owner, deal_id, due, done in acts:
        if done is True:
            add((_month(due), org, owner), "activities_done")
            if deal_id is not None:
                add((_month(due), org, owner), "deal_activities_done")
    for _, org, owner, status, add_time, close in deals:
        add((_month(add_time), org, owner), "deals_created")
        if status in ("won", "lost") and close is not None:
            add((_month(close), org, owner), "deals_won" if status == "won" else "deals_lost")
    return counts


def test_hot_pair_scorecard_counts(spark):
    acts, deals, a, d = _facts(spark)
    got = scorecard_by_fact_keys(a.repartition(6), d.repartition(4))
    want = _brute_counts(acts, deals)
    got_map = {(r["month"], r["org_id"], r["owner_id"]): {m: r[m] for m in METRICS} for r in got.collect()}
    assert got_map == want


def test_hot_pair_dense_scorecard(spark):
    acts, deals, a, d = _facts(spark)
    got = dense_monthly_scorecard(a, d, "2024-10-15")
    counts = _brute_counts(acts, deals)
    pairs = {(k[1], k[2]) for k in counts}
    months = [dt.datetime(2023, m, 1) for m in range(6, 13)] + [dt.datetime(2024, m, 1) for m in range(1, 11)]
    want = {}
    for org, owner in pairs:
        for m in months:
            want[(m, org, owner)] = counts.get((m, org, owner), dict.fromkeys(METRICS, 0))
    for key, c in counts.items():
        if key[0] > dt.datetime(2024, 10, 1):
            want[key] = c
    rows = got.collect()
    assert len(rows) == len(want)
    assert {(r["month"], r["org_id"], r["owner_id"]): {m: r[m] for m in METRICS} for r in rows} == want
    assert "CartesianProduct" not in _plan(got) and "BroadcastNestedLoopJoin" not in _plan(got)


def test_month_over_month_reads_the_calendar_month_before(spark):
    acts, deals, a, d = _facts(spark)
    got = scorecard_month_over_month(a, d, "2024-03-15").collect()
    counts = _brute_counts(acts, deals)

    def before(m):
        return dt.datetime(m.year - 1, 12, 1) if m.month == 1 else dt.datetime(m.year, m.month - 1, 1)

    zero = dict.fromkeys(METRICS, 0)
    assert got
    for r in got:
        now = counts.get((r["month"], r["org_id"], r["owner_id"]), zero)
        prev = counts.get((before(r["month"]), r["org_id"], r["owner_id"]), zero)
        for m in METRICS:
            assert (r[m], r[f"{m}_prev"], r[f"{m}_change"]) == (now[m], prev[m], now[m] - prev[m]), (r, m)


def test_owner_activity_streaks_by_brute_force(spark):
    rnd = random.Random(21)
    rows = []
    for i in range(4000):
        owner = 1 if i % 2 else rnd.choice([2, 3, 4, None])
        month = rnd.choice([1, 2, 3, 5, 6, 7, 8, 11, 12]) if owner != 3 else rnd.choice([4, 9])
        rows.append((i, owner, f"2024-{month:02d}-{rnd.randint(1, 28):02d}", rnd.choice([True, False, None])))
    rows += [(9000, 2, "not a date", True), (9001, 4, "2025-02-01", True)]  # bad text; a month after as_of
    acts = spark.createDataFrame(rows, "id bigint, owner_id bigint, due_date string, done boolean")
    got = {r["owner_id"]: r for r in owner_activity_streaks(acts, "2024-12-20").collect()}
    active = {}
    for _, owner, due, done in rows:
        if done is True and owner is not None and due[:4] == "2024":
            active.setdefault(owner, set()).add(int(due[5:7]))
    for owner, ms in active.items():
        runs, start = [], None
        for m in range(1, 14):
            if m in ms and start is None:
                start = m
            if m not in ms and start is not None:
                runs.append((m - start, start))
                start = None
        r = got[owner]
        best = max(runs)
        assert r["active_months"] == len(ms)
        assert (r["longest_streak"], r["longest_streak_start"]) == (best[0], dt.datetime(2024, best[1], 1))
        assert r["current_streak"] == next((n for n, s in runs if s + n - 1 == 12), 0)
    assert set(got) == set(active)


def test_page_fetch_timeline_on_a_long_chain(spark):
    base = dt.datetime(2024, 5, 1, 8, 0, 0)
    rows = _chain_pages(hot_pages=300, break_at=200)
    # Page k of the long chain is fetched 2 s after page k-1, except one 90 s wait before page 120.
    offsets, t = {}, 0.0
    for k in range(300):
        t += 0 if k == 0 else (90.0 if k == 120 else 2.0)
        offsets[k] = t
    timed = [(run, ent, k, tok, body, base + dt.timedelta(seconds=offsets[k] if run == "hot" else 0))
             for run, ent, k, tok, body in rows]
    pages = spark.createDataFrame(
        timed, "run_id string, entity string, page_no bigint, request_token string, body string, fetched_at timestamp_ntz"
    )
    got = {r["run_id"]: r for r in P.page_fetch_timeline(pages.repartition(5)).collect()}
    hot = got["hot"]
    span = offsets[199]
    assert (hot["pages"], hot["first_fetch"], hot["last_fetch"]) == (200, base, base + dt.timedelta(seconds=span))
    assert hot["span_seconds"] == span and hot["max_gap_seconds"] == 90.0
    assert abs(hot["pages_per_minute"] - 200 / (span / 60)) < 1e-9
    assert got["a"]["pages"] == 1 and got["a"]["max_gap_seconds"] is None and got["a"]["pages_per_minute"] is None
