"""Reports on organizations as a whole: duplicates merged into one record, and an account page for each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.timestamps import midnight, parse_utc_timestamp, utc_time_sql
from dealflow.operators.groups import connected_groups
from dealflow.operators.metrics import EXTRACTION_DATE_SQL
from dealflow.plans.quality import name_key
from dealflow.session import write_and_read

#: The column of each table that refers to an organization.
ORGANIZATION_COLUMNS = {"deals": "org_id", "activities": "org_id", "leads": "organization_id", "notes": "org_id"}


def organization_survivors(organizations: DataFrame) -> DataFrame:
    """``organization_id`` and ``survivor_id``, the smallest id that shared names connect it to.

    Names count as equal regardless of case, Unicode form and extra white space. Each id is
    linked to the smallest one under its name, so a name that many ids share makes no pairs.
    """
    ids = organizations.where(F.col("id").isNotNull()).select("id").distinct()
    named = organizations.where(F.col("id").isNotNull()).select("id", "name").distinct().select("id", name_key("name").alias("name_key"))
    named = named.where(F.col("name_key").isNotNull()).distinct()
    first = named.groupBy("name_key").agg(F.min("id").alias("b"))
    groups = connected_groups(named.join(first, "name_key").select(F.col("id").alias("a"), "b"))
    return ids.join(groups, "id", "left").select(F.col("id").alias("organization_id"), F.coalesce("root", "id").alias("survivor_id"))


def merge_duplicate_organizations(tables: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Write the tables with duplicates merged under ``target_dir``; returns what became of each id.

    ``organizations`` keeps the survivors' rows. In the other tables references to merged ids
    point to the survivor; null and unknown ones, and all other columns, stay as they are. The
    result has, per organization id, its survivor, the size of its group and how many rows of
    each table moved away from it.
    """
    organizations = tables["organizations"]
    survivors = write_and_read(organization_survivors(organizations), f"{target_dir}/survivors")
    moved = survivors.where("organization_id != survivor_id").withColumnsRenamed({"organization_id": "_from", "survivor_id": "_to"})
    organizations.join(moved, organizations["id"] == moved["_from"], "left_anti").write.parquet(f"{target_dir}/organizations")
    counts = []
    for name, column in ORGANIZATION_COLUMNS.items():
        table = tables[name]
        changed = table.join(moved, table[column] == moved["_from"], "left").withColumn(column, F.coalesce("_to", column))
        changed.select(*table.columns).write.parquet(f"{target_dir}/{name}")
        counts.append(table.select(F.col(column).alias("_from"), F.lit(name).alias("table")))
    per_id = reduce(DataFrame.unionByName, counts).groupBy("_from").agg(*(F.count_if(F.col("table") == name).alias(name) for name in ORGANIZATION_COLUMNS))
    sizes = survivors.groupBy("survivor_id").agg(F.count("*").alias("group_size"))
    rows = survivors.join(sizes, "survivor_id").join(moved.join(per_id, "_from").drop("_to"), F.col("organization_id") == F.col("_from"), "left")
    return rows.select("organization_id", "survivor_id", "group_size", *(F.coalesce(name, F.lit(0)).alias(name) for name in ORGANIZATION_COLUMNS))


def _current_deals(deals: DataFrame) -> DataFrame:
    """``org_id``, ``id`` and ``status`` of the latest versions of each deal, all of them where tied."""
    time = parse_utc_timestamp("update_time")
    rank = F.struct(time.isNotNull().alias("known"), time.alias("time"))
    tied = deals.groupBy("id", rank.alias("rank")).agg(F.collect_set(F.struct("org_id", "status")).alias("versions"))
    latest = tied.groupBy("id").agg(F.max_by("versions", "rank").alias("versions"))
    return latest.select("id", F.inline("versions"))


def organization_overview(tables: dict[str, DataFrame], as_of: str | Column) -> DataFrame:
    """One account page per organization: names, deals, last and next activity, leads and notes.

    Facts are brought to one shape, stacked, and folded by organization in a single aggregate, so
    an organization with very many facts is summed up in each task before it is shuffled.
    """
    organizations, activities, leads, notes = (tables[t] for t in ("organizations", "activities", "leads", "notes"))
    due = parse_utc_timestamp("due_date")
    done = F.coalesce(F.col("done"), F.lit(False))
    acts = activities.where("org_id IS NOT NULL").select("id", "org_id", done.alias("done"), "due_date").dropDuplicates(["id"])
    deals = _current_deals(tables["deals"]).distinct()
    facts = {
        "known": organizations.where("id IS NOT NULL").select(F.col("id").alias("org_id"), F.lit(True).alias("known"), "name").distinct(),
        "open": deals.where("status = 'open'").select("org_id", F.lit(1).alias("open_deals")),
        "won": deals.where("status = 'won'").select("org_id", F.lit(1).alias("won_deals")),
        "activities": acts.select(
            "org_id",
            done.cast("int").alias("activities_done"),
            F.when(done, due).alias("last_done"),
            F.when(~done & (due >= midnight(as_of)), due).alias("next_due"),
        ),
        "leads": leads.where("NOT is_archived").select("id", F.col("organization_id").alias("org_id")).dropDuplicates(["id"]).select("org_id", F.lit(1).alias("open_leads")),
        "notes": notes.select("org_id", F.lit(1).alias("notes"), parse_utc_timestamp("add_time").alias("last_note")),
    }
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts.values())

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)

    pages = rows.where("org_id IS NOT NULL").groupBy(F.col("org_id").alias("organization_id")).agg(
        F.max("known").alias("known"),
        F.sort_array(F.collect_set("name")).alias("names"),
        total("open_deals"),
        total("won_deals"),
        total("activities_done"),
        F.max("last_done").alias("last_done"),
        F.min("next_due").alias("next_due"),
        total("open_leads"),
        total("notes"),
        F.max("last_note").alias("last_note"),
    )
    return pages.where("known").drop("known")


# DuckDB SQL of the overview, one subquery per figure, used to check the Spark plan.
ORGANIZATION_OVERVIEW_SQL = f"""
WITH o AS (SELECT DISTINCT id FROM organizations WHERE id IS NOT NULL),
a AS (SELECT DISTINCT id, org_id, done, {utc_time_sql('due_date')} AS due FROM activities),
d AS (SELECT DISTINCT id, org_id, status FROM (
        SELECT *, rank() OVER (PARTITION BY id ORDER BY {utc_time_sql('update_time')} DESC NULLS LAST) AS r FROM deals) t WHERE r = 1)
SELECT o.id AS organization_id,
       coalesce((SELECT list_sort(list(DISTINCT name)) FROM organizations x WHERE x.id = o.id AND name IS NOT NULL), []) AS names,
       (SELECT count(DISTINCT d.id) FROM d WHERE d.org_id = o.id AND status = 'open') AS open_deals,
       (SELECT count(DISTINCT d.id) FROM d WHERE d.org_id = o.id AND status = 'won') AS won_deals,
       (SELECT count(*) FROM a WHERE a.org_id = o.id AND done) AS activities_done,
       (SELECT max(due) FROM a WHERE a.org_id = o.id AND done) AS last_done,
       (SELECT min(due) FROM a WHERE a.org_id = o.id AND done IS DISTINCT FROM true AND due >= {EXTRACTION_DATE_SQL}) AS next_due,
       (SELECT count(DISTINCT l.id) FROM leads l WHERE l.organization_id = o.id AND NOT is_archived) AS open_leads,
       (SELECT count(*) FROM notes n WHERE n.org_id = o.id) AS notes,
       (SELECT max({utc_time_sql('add_time')}) FROM notes n WHERE n.org_id = o.id) AS last_note
FROM o
"""
