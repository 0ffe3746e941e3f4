"""Data-quality reports over the entity tables."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.functions.timestamps import parse_utc_timestamp, utc_time_sql

# Text time columns checked per entity table.
TIME_COLUMNS_CHECKED = {
    "activities": ["due_date", "add_time", "update_time", "marked_as_done_time"],
    "deals": ["add_time", "update_time", "close_time", "expected_close_date", "first_won_time"],
    "organizations": ["add_time", "update_time"],
    "leads": ["add_time", "update_time", "expected_close_date"],
    "notes": ["add_time", "update_time"],
    "crm_users": ["created", "modified"],
}


def quarantine_bad_timestamps(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per non-null text time that fails the strict parse rule, with its table, column and row id."""
    parts = []
    for name, cols in TIME_COLUMNS_CHECKED.items():
        df = tables[name]
        cells = df.select(
            F.col("id").cast("string").alias("row_id"),
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])),
        )
        bad = cells.where(F.col("value").isNotNull() & parse_utc_timestamp("value").isNull())
        parts.append(bad.select(F.lit(name).alias("table_name"), "column_name", "row_id", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, exact repeats, distinct ids and ids carrying differing rows."""
    parts = []
    for name, df in tables.items():
        # Rows are told apart by a 256-bit digest, so long texts are never shuffled.
        # As text each cell is whole, and nulls, which the text leaves out, differ from every value.
        row = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)
        per_row = df.groupBy("id", row.alias("r")).agg(F.count(F.lit(1)).alias("n"))
        per_id = per_row.groupBy("id").agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants")
        )
        summary = per_id.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count("id").alias("distinct_ids"),
            F.count_if(F.col("id").isNotNull() & (F.col("variants") >= 2)).cast("bigint").alias("conflicting_ids"),
        )
        parts.append(
            summary.select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "distinct_ids",
                "conflicting_ids",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# (table, column, target table, target column) of every reference checked.
REFERENCES = [
    ("activities", "org_id", "organizations", "id"),
    ("deals", "org_id", "organizations", "id"),
    ("notes", "org_id", "organizations", "id"),
    ("leads", "organization_id", "organizations", "id"),
    ("activities", "owner_id", "crm_users", "id"),
    ("deals", "owner_id", "crm_users", "id"),
    ("leads", "owner_id", "crm_users", "id"),
    ("notes", "user_id", "crm_users", "id"),
    ("activities", "deal_id", "deals", "id"),
    ("notes", "deal_id", "deals", "id"),
]


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference: rows and distinct values pointing at ids that do not exist (nulls are not orphans).

    Each table is read once. Its ids and references are counted per target and value, which
    partial aggregation does for a hot value in each task, so all of them meet in one shuffle.
    """
    targets = {target: target_col for _, _, target, target_col in REFERENCES}
    parts = []
    for name in {t for t, *_ in REFERENCES} | set(targets):
        # Number 0 stands for an id that exists, n for the n-th reference.
        cells = [(0, name, targets[name])] if name in targets else []
        cells += [(n, target, column) for n, (table, column, target, _) in enumerate(REFERENCES, 1) if table == name]
        structs = [F.struct(F.lit(n).alias("ref"), F.lit(target).alias("target"), F.col(c).alias("value")) for n, target, c in cells]
        parts.append(tables[name].select(F.inline(F.array(*structs))).where(F.col("value").isNotNull()))
    rows = reduce(DataFrame.unionByName, parts)
    numbers = range(1, len(REFERENCES) + 1)
    met = rows.groupBy("target", "value").agg(
        F.max(F.col("ref") == 0).alias("exists"), *(F.count_if(F.col("ref") == n).alias(f"n{n}") for n in numbers)
    )
    sums = [(F.coalesce(F.sum(f"n{n}"), F.lit(0)).alias(f"rows{n}"), F.count_if(F.col(f"n{n}") > 0).alias(f"ids{n}")) for n in numbers]
    totals = met.where("NOT exists").agg(*(c for pair in sums for c in pair))
    lines = [
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"rows{n}").alias("orphan_rows"), F.col(f"ids{n}").alias("orphan_ids"))
        for n, (t, c, *_) in enumerate(REFERENCES, 1)
    ]
    return totals.select(F.inline(F.array(*lines)))


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """NFC, full case folding, then trimmed white space with inner runs made one space; empty is null."""

    def one(s):
        if s is None:
            return None
        key = " ".join(unicodedata.normalize("NFC", s).casefold().split())
        return key or None

    return names.map(one)


def organization_name_duplicates(organizations: DataFrame) -> DataFrame:
    """Normalized organization names carried by two or more distinct ids."""
    pairs = organizations.where(F.col("name").isNotNull()).select("id", "name").distinct()
    keyed = pairs.select(name_key("name").alias("name_key"), "id").where(F.col("name_key").isNotNull()).distinct()
    return (
        keyed.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("org_ids"))
        .where(F.col("n_ids") >= 2)
    )


# DuckDB SQL stating what the reports above return, used to check the Spark plans.
QUARANTINE_BAD_TIMESTAMPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(id AS VARCHAR) AS row_id, {c} AS value "
    f"FROM {t} WHERE {c} IS NOT NULL AND {utc_time_sql(c)} IS NULL"
    for t, cols in TIME_COLUMNS_CHECKED.items()
    for c in cols
)

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
       (SELECT count(DISTINCT id) FROM {t}) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM {t}) WHERE id IS NOT NULL
                              GROUP BY id HAVING count(*) >= 2)) AS conflicting_ids"""
    for t in ["activities", "deals", "organizations", "crm_users", "leads", "notes"]
)

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS orphan_rows, count(DISTINCT {c}) AS orphan_ids
FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {tc} FROM {tt} WHERE {tc} IS NOT NULL)"""
    for t, c, tt, tc in REFERENCES
)
