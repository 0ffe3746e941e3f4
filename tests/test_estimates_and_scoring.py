"""Approximate aggregates against exact values, and the outcome model on held-out deals."""

from __future__ import annotations

import math
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from dealflow import jobs
from dealflow.operators.metrics import _M  # DuckDB month expression
from dealflow.plans import scoring

from .compare import duck


def test_approx_distinct_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    exact = dict(
        ((m, o), n)
        for m, o, n in duck(base).execute(
            f"SELECT {_M('due_date')} AS month, owner_id, count(DISTINCT org_id) FROM activities "
            "WHERE done AND org_id IS NOT NULL AND owner_id IS NOT NULL GROUP BY 1, 2 HAVING month IS NOT NULL"
        ).fetchall()
    )
    got = {(r["month"], r["owner_id"]): r["active_orgs"] for r in jobs.approx_active_orgs_per_owner_month(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    orgs = {r["month"]: r["orgs"] for r in jobs.approx_distinct_contacted_orgs(spark, base).collect()}
    exact_m = dict(
        duck(base).execute(
            f"SELECT {_M('due_date')} AS month, count(DISTINCT org_id) FROM activities "
            "WHERE done AND org_id IS NOT NULL GROUP BY 1 HAVING month IS NOT NULL"
        ).fetchall()
    )
    assert set(orgs) == set(exact_m) and all(abs(orgs[k] - exact_m[k]) <= 0.05 * exact_m[k] for k in exact_m)


def test_quantiles_within_rank_tolerance(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    values = {}
    for m, v in duck(base).execute(
        f"SELECT {_M('add_time')} AS month, value FROM deals WHERE value IS NOT NULL AND {_M('add_time')} IS NOT NULL"
    ).fetchall():
        values.setdefault(m, []).append(v)
    for r in jobs.approx_deal_value_quantiles(spark, base).collect():
        vs = sorted(values[r["month"]])
        n = len(vs)
        assert r["n"] == n
        for q, got in ((0.5, r["median"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_outcome_model_learns_a_planted_signal(spark):
    # Made-up deals: wins have more completed linked activities than losses.
    rng = random.Random(7)
    deals, acts = [], []
    aid = 0
    for i in range(600):
        won = i % 2 == 0
        status = "won" if won else "lost"
        if i >= 500:
            status = "open"
        deals.append((i, 1, 1, 1, 1, status, 100.0 + i, "USD", 1, 3, 2, "2024-01-01T00:00:00Z"))
        for _ in range(rng.randint(4, 8) if won else rng.randint(0, 3)):
            aid += 1
            acts.append((aid, i, True))
    deals_df = spark.createDataFrame(
        deals,
        "id bigint, org_id bigint, owner_id bigint, pipeline_id bigint, stage_id bigint, status string, value double, "
        "currency string, products_count bigint, activities_count bigint, done_activities_count bigint, update_time string",
    )
    acts_df = spark.createDataFrame(acts, "id bigint, deal_id bigint, done boolean")
    feats = scoring.deal_features(deals_df, acts_df)
    closed = feats.where(F.col("label").isNotNull())
    train, held_out = closed.where(F.col("id") % 5 != 0), closed.where(F.col("id") % 5 == 0)
    model = scoring.train_outcome_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out))
    assert auc > 0.9
    scored = scoring.deal_outcome_scoring(deals_df, acts_df).collect()
    assert len(scored) == 100 and all(0.0 <= r["win_score"] <= 1.0 for r in scored)
