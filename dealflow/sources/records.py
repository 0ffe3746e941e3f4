"""Records of reached pages turned into typed entity tables.

Every field is read by JSON key with a type check (see
:mod:`dealflow.functions.json_fields`): an absent key, JSON null or a value of
another JSON type gives null, and text times are parsed by the strict UTC
rule. Each typed table keeps ``run_id, page_no, record_no`` as its key, so
repeats of a record in a run stay visible.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.json_fields import (
    field,
    json_boolean,
    json_double,
    json_flag,
    json_long,
    json_string,
    json_string_array,
    json_type,
)
from dealflow.functions.timestamps import parse_utc_timestamp, utc_time_sql
from dealflow.sources.pages import (
    CURSOR_ENTITIES,
    OFFSET_ENTITIES,
    PAGE_KEY,
    SCAN_CURSOR_PAGES_SQL,
    SCAN_OFFSET_PAGES_SQL,
    record_variants,
)

POSITION = ["run_id", "page_no", "record_no"]


def _rec() -> Column:
    return F.col("rec")


def _time(name: str) -> Column:
    return parse_utc_timestamp(json_string(_rec(), f"$.{name}")).alias(name)


def _long(name: str, object_id: bool = False) -> Column:
    return json_long(_rec(), f"$.{name}", object_id=object_id).alias(name)


def _str(name: str) -> Column:
    return json_string(_rec(), f"$.{name}").alias(name)


def entity_fields(entity: str) -> list[Column]:
    """Typed columns of ``entity``, read from its records."""
    return _entity_fields()[entity]()


def _entity_fields() -> dict[str, Callable[[], list[Column]]]:
    return {
        "deals": lambda: [
            _long("id", True),
            _str("title"),
            _str("status"),
            _long("org_id", True),
            _long("owner_id", True),
            json_double(_rec(), "$.value").alias("value"),
            _str("currency"),
            _time("add_time"),
            _time("update_time"),
            _time("close_time"),
            _long("products_count", True),
        ],
        "activities": lambda: [
            _long("id", True),
            _str("type"),
            _str("subject"),
            json_flag(_rec(), "$.done").alias("done"),
            _time("due_date"),
            _long("org_id", True),
            _long("owner_id", True),
            _long("deal_id", True),
            _time("add_time"),
            _time("update_time"),
        ],
        "organizations": lambda: [
            _long("id"),
            _str("name"),
            _long("owner_id", True),
            F.when(json_type(field(_rec(), "$.owner_id")).startswith("OBJECT"), json_string(_rec(), "$.owner_id.name")).alias(
                "owner_name"
            ),
            _str("address"),
            _long("people_count"),
            _time("add_time"),
            _time("update_time"),
        ],
        "users": lambda: [
            _long("id"),
            _str("name"),
            json_boolean(_rec(), "$.active_flag").alias("active_flag"),
            _time("created"),
        ],
        "leads": lambda: [
            _str("id"),
            _str("title"),
            _long("owner_id"),
            F.when(
                json_type(field(_rec(), "$.value")).startswith("OBJECT"), json_double(_rec(), "$.value.amount")
            ).alias("value_amount"),
            F.when(
                json_type(field(_rec(), "$.value")).startswith("OBJECT"), json_string(_rec(), "$.value.currency")
            ).alias("value_currency"),
            json_string_array(_rec(), "$.label_ids").alias("label_ids"),
            _time("add_time"),
            _time("update_time"),
        ],
        "notes": lambda: [
            _long("id"),
            _str("content"),
            _long("deal_id"),
            _long("user_id"),
            _time("add_time"),
            _time("update_time"),
        ],
    }


def _entity_records(pages: DataFrame, entity: str) -> DataFrame:
    entities = CURSOR_ENTITIES if entity in CURSOR_ENTITIES else OFFSET_ENTITIES
    recs = record_variants(pages.where(F.col("entity") == entity), entities)
    return recs


def ingest_entity(pages: DataFrame, entity: str) -> DataFrame:
    """Typed table of one entity from the reached records of every run in ``pages``."""
    return _entity_records(pages, entity).select(*POSITION, *entity_fields(entity))


def load_entities(pages: DataFrame, entities: tuple[str, ...] = CURSOR_ENTITIES + OFFSET_ENTITIES) -> dict[str, DataFrame]:
    """Typed tables of ``entities`` by name, each with its own paging style and time columns."""
    return {entity: ingest_entity(pages, entity) for entity in entities}


def ingest_deals(pages: DataFrame) -> DataFrame:
    return ingest_entity(pages, "deals")


def ingest_activities(pages: DataFrame) -> DataFrame:
    return ingest_entity(pages, "activities")


def ingest_organizations(pages: DataFrame) -> DataFrame:
    return ingest_entity(pages, "organizations")


def ingest_users(pages: DataFrame) -> DataFrame:
    return ingest_entity(pages, "users")


def ingest_leads(pages: DataFrame) -> DataFrame:
    return ingest_entity(pages, "leads")


def ingest_notes(pages: DataFrame) -> DataFrame:
    return ingest_entity(pages, "notes")


def record_schema(records: DataFrame, col: str = "rec") -> str:
    """The merged schema of variant records, as a DDL string, from one distributed aggregate.

    Keys seen with different JSON types are typed ``variant``. Only the schema
    (a short string) reaches the driver.
    """
    row = records.agg(F.schema_of_variant_agg(col).alias("s")).first()
    schema = row["s"] if row and row["s"] else "OBJECT<>"
    if not schema.startswith("OBJECT<"):
        return "struct<value: variant>"
    return re.sub(r"\bVOID\b", "VARIANT", schema.replace("OBJECT<", "STRUCT<"))


def records_to_table(records: DataFrame, col: str = "rec", schema: str | None = None) -> DataFrame:
    """Ragged variant records as columns, one per key seen anywhere; nested values kept.

    Missing keys are null. Without ``schema`` it is inferred with
    :func:`record_schema`. Keys are ordered by name.
    """
    schema = schema or record_schema(records, col)
    keep = [c for c in records.columns if c != col]
    typed = records.select(*keep, F.try_variant_get(F.col(col), "$", schema).alias("_fields"))
    return typed.select(*keep, "_fields.*")


def entity_records_table(pages: DataFrame, entity: str | None = None) -> DataFrame:
    """Every reached record as columns, keyed by run, entity, page and position.

    The columns are the union of the keys of all entities, or of ``entity`` alone if one is named.
    """
    recs = _entity_records(pages, entity) if entity else record_variants(pages, CURSOR_ENTITIES + OFFSET_ENTITIES)
    return records_to_table(recs.select(*PAGE_KEY, "record_no", "rec"))


# DuckDB SQL of the typed entity tables, used to check the Spark plans. Each
# field is read from the record's JSON text with the same type checks.
def _sql_typed(kind: str, path: str) -> str:
    t = f"json_type(record, '{path}')"
    raw = f"json_extract(record, '{path}')"
    if kind == "long":
        return f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({raw} AS BIGINT) END)"
    if kind == "long_or_id":
        inner = _sql_typed("long", f"{path}.id")
        return f"(CASE WHEN {t} = 'OBJECT' THEN {inner} ELSE {_sql_typed('long', path)} END)"
    if kind == "string":
        return f"(CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(record, '{path}') END)"
    if kind == "double":
        return f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST({raw} AS DOUBLE) END)"
    if kind == "boolean":
        return f"(CASE WHEN {t} = 'BOOLEAN' THEN TRY_CAST({raw} AS BOOLEAN) END)"
    if kind == "flag":
        n = f"TRY_CAST({raw} AS BIGINT)"
        return (
            f"(CASE WHEN {t} = 'BOOLEAN' THEN TRY_CAST({raw} AS BOOLEAN) "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT') AND {n} = 1 THEN true "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT') AND {n} = 0 THEN false END)"
        )
    if kind == "strings":
        return f"(CASE WHEN {t} = 'ARRAY' THEN CAST({raw} AS VARCHAR[]) END)"
    if kind == "time":
        return utc_time_sql(_sql_typed("string", path))
    raise ValueError(kind)


def _sql_when_object(path: str, kind: str, sub: str) -> str:
    return f"(CASE WHEN json_type(record, '{path}') = 'OBJECT' THEN {_sql_typed(kind, f'{path}.{sub}')} END)"


# Field name and JSON kind of each typed column, in column order.
_SQL_FIELDS: dict[str, list[tuple[str, str]]] = {
    "deals": [
        ("id", "long_or_id"), ("title", "string"), ("status", "string"), ("org_id", "long_or_id"),
        ("owner_id", "long_or_id"), ("value", "double"), ("currency", "string"), ("add_time", "time"),
        ("update_time", "time"), ("close_time", "time"), ("products_count", "long_or_id"),
    ],
    "activities": [
        ("id", "long_or_id"), ("type", "string"), ("subject", "string"), ("done", "flag"), ("due_date", "time"),
        ("org_id", "long_or_id"), ("owner_id", "long_or_id"), ("deal_id", "long_or_id"), ("add_time", "time"),
        ("update_time", "time"),
    ],
    "organizations": [
        ("id", "long"), ("name", "string"), ("owner_id", "long_or_id"), ("owner_name", "owner_name"),
        ("address", "string"), ("people_count", "long"), ("add_time", "time"), ("update_time", "time"),
    ],
    "users": [("id", "long"), ("name", "string"), ("active_flag", "boolean"), ("created", "time")],
    "leads": [
        ("id", "string"), ("title", "string"), ("owner_id", "long"), ("value_amount", "value_amount"),
        ("value_currency", "value_currency"), ("label_ids", "strings"), ("add_time", "time"), ("update_time", "time"),
    ],
    "notes": [
        ("id", "long"), ("content", "string"), ("deal_id", "long"), ("user_id", "long"), ("add_time", "time"),
        ("update_time", "time"),
    ],
}


def _sql_column(name: str, kind: str) -> str:
    if kind == "owner_name":
        return _sql_when_object("$.owner_id", "string", "name")
    if kind == "value_amount":
        return _sql_when_object("$.value", "double", "amount")
    if kind == "value_currency":
        return _sql_when_object("$.value", "string", "currency")
    return _sql_typed(kind, f"$.{name}")


def ingest_sql(entity: str) -> str:
    """DuckDB SQL of :func:`ingest_entity` for ``entity`` over the landed pages."""
    scan = SCAN_CURSOR_PAGES_SQL if entity in CURSOR_ENTITIES else SCAN_OFFSET_PAGES_SQL
    cols = ",\n       ".join(f"{_sql_column(n, k)} AS {n}" for n, k in _SQL_FIELDS[entity])
    return f"""
SELECT run_id, page_no, record_no,
       {cols}
FROM ({scan}) s WHERE entity = '{entity}'
"""


INGEST_DEALS_SQL = ingest_sql("deals")
INGEST_ACTIVITIES_SQL = ingest_sql("activities")
INGEST_ORGANIZATIONS_SQL = ingest_sql("organizations")
INGEST_USERS_SQL = ingest_sql("users")
INGEST_LEADS_SQL = ingest_sql("leads")
INGEST_NOTES_SQL = ingest_sql("notes")
