"""Merged organizations, lead conversion and medians against plain Python. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import pytest

from dealflow import jobs
from dealflow.operators.groups import connected_groups
from dealflow.operators.medians import group_medians
from dealflow.plans.leads_notes import lead_conversion_by_source
from dealflow.plans.organizations import ORGANIZATION_COLUMNS, merge_duplicate_organizations

ORGS = "id bigint, name string"


def _tables(spark, orgs):
    draw = random.Random(4)
    ids = [o for o, _ in orgs] + [None, 10**6]
    facts = {t: [(n, draw.choice(ids), "kept") for n in range(400)] for t in ORGANIZATION_COLUMNS}
    tables = {t: spark.createDataFrame(rows, f"id bigint, {ORGANIZATION_COLUMNS[t]} bigint, other string") for t, rows in facts.items()}
    return {"organizations": spark.createDataFrame(orgs, ORGS), **tables}, facts


def test_merge_follows_long_chains_and_a_second_merge_moves_nothing(spark, scratch):
    # Each id shares one name with the next; the ids of the chain are shuffled.
    chain = list(range(100, 160))
    random.Random(1).shuffle(chain)
    orgs = [(i, f"Link {n}") for n, i in enumerate(chain)] + [(i, f"  LINK   {n + 1} ") for n, i in enumerate(chain)]
    orgs += [(i, "Everyone") for i in range(1, 40)] + [(50, "Café"), (51, "CAFÉ"), (52, "Cafe"), (53, None), (54, ""), (55, " "), (50, "Café")]
    tables, facts = _tables(spark, orgs)
    found = {r["organization_id"]: r for r in merge_duplicate_organizations(tables, f"{scratch}/one").collect()}
    roots = {i: 100 for i in chain} | {i: 1 for i in range(1, 40)} | {50: 50, 51: 50} | {i: i for i in (52, 53, 54, 55)}
    assert {i: r["survivor_id"] for i, r in found.items()} == roots
    sizes = Counter(roots.values())
    assert all(r["group_size"] == sizes[roots[i]] for i, r in found.items())
    written = {t: spark.read.parquet(f"{scratch}/one/{t}") for t in tables}
    for table, column in ORGANIZATION_COLUMNS.items():
        moved = Counter(o for _, o, _ in facts[table] if roots.get(o, o) != o)
        assert {i: r[table] for i, r in found.items() if r[table]} == moved
        rows = {tuple(r) for r in written[table].collect()}
        assert rows == {(n, roots.get(o, o), other) for n, o, other in facts[table]} and written[table].columns == tables[table].columns
    assert {r["id"] for r in written["organizations"].collect()} == set(roots.values())
    again = merge_duplicate_organizations(written, f"{scratch}/two").collect()
    assert all(r["organization_id"] == r["survivor_id"] and r["group_size"] == 1 and r["deals"] == 0 for r in again)


def test_merge_of_given_tables_keeps_all_facts(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.01"
    found = jobs.merge_duplicate_organizations(spark, base, f"{scratch}/merged")
    assert found.count() == spark.read.parquet(f"{base}/organizations.parquet").where("id IS NOT NULL").select("id").distinct().count()
    assert found.where("organization_id != survivor_id").count() > 0
    for table in ORGANIZATION_COLUMNS:
        assert spark.read.parquet(f"{scratch}/merged/{table}").count() == spark.read.parquet(f"{base}/{table}.parquet").count()


@pytest.mark.parametrize("n", [1, 2, 50])
def test_connected_groups(spark, n):
    links = [(i, i + 1) for i in range(n)] + [(200, 200 + i) for i in range(1, n + 1)] + [(5000, 5000)]
    found = {r["id"]: r["root"] for r in connected_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(n + 1)} | {200 + i: 200 for i in range(n + 1)}


def test_lead_conversion_of_a_person_with_very_many_deals(spark):
    draw, start = random.Random(7), dt.datetime(2024, 1, 1)

    def moment(days):
        return (start + dt.timedelta(seconds=draw.randrange(86_400 * days) // 600 * 600)).strftime("%Y-%m-%dT%H:%M:%SZ")

    deals = [(1, moment(90)) for _ in range(3000)] + [(draw.randint(2, 40), moment(60)) for _ in range(60)] + [(None, moment(9)), (1, "junk")]
    leads = [(f"l{n}", draw.choice(["Web", "web", None]), draw.choice([1, 1, None, *range(2, 40)]), moment(120)) for n in range(300)]
    leads += [("bad", "Mail", 1, "N/A"), ("late", "Mail", 1, "2030-01-01")] + leads[:20]
    seen = defaultdict(list)
    for _, source, person, added in set(leads):
        times = [made for p, made in deals if p == person and p is not None and made != "junk" and added != "N/A" and made >= added]
        wait = dt.datetime.fromisoformat(min(times)) - dt.datetime.fromisoformat(added) if times else None
        seen[source].append(wait and wait.total_seconds() / 86_400 if wait != dt.timedelta(0) else 0.0)
    expected = {s: (len(w), len(k := [x for x in w if x is not None]), statistics.median(k) if k else None) for s, w in seen.items()}
    found = lead_conversion_by_source(
        spark.createDataFrame(leads, "id string, source_name string, person_id bigint, add_time string").repartition(5),
        spark.createDataFrame(deals, "person_id bigint, add_time string"),
    )
    rows = {r["source_name"]: (r["leads"], r["converted"], r["median_days"]) for r in found.collect()}
    assert rows.keys() == expected.keys()
    assert all(rows[s][:2] == expected[s][:2] and rows[s][2] == pytest.approx(expected[s][2]) for s in rows)


@pytest.mark.parametrize("step", [1, 10, 1000])
def test_medians_of_ranges(spark, step):
    draw = random.Random(step)
    rows = [(k, "x" if k else None, v) for k in (None, 1, 2, 3) for v in [draw.randint(-50, 50) for _ in range(draw.randint(1, 60))]]
    rows += [(4, "x", None), (5, "x", 7), (5, "x", None)]
    groups = defaultdict(list)
    for a, b, v in rows:
        if v is not None:
            groups[a, b].append(v)
    found = group_medians(spark.createDataFrame(rows, "a int, b string, v bigint"), ["a", "b"], "v", step)
    assert {(r["a"], r["b"]): r["median"] for r in found.collect()} == {k: statistics.median(v) for k, v in groups.items()}
