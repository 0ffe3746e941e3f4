"""Projections and input conformance.

An input may lack a column the scorecard reads. A missing fact column is
added as a typed null, so it contributes nothing instead of failing; an empty
input is simply an empty DataFrame with the declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns the scorecard reads from each fact table, with their types.
ACTIVITY_FACT_COLUMNS = {
    "org_id": "bigint",
    "owner_id": "bigint",
    "deal_id": "bigint",
    "done": "boolean",
    "due_date": "string",
}
DEAL_FACT_COLUMNS = {
    "org_id": "bigint",
    "owner_id": "bigint",
    "status": "string",
    "add_time": "string",
    "close_time": "string",
}


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select the keys of ``mapping`` in order, renamed to its values."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def ensure_columns(df: DataFrame, defaults: dict[str, tuple[str, object]]) -> DataFrame:
    """Add each missing column ``name`` as ``lit(value).cast(type)`` from ``defaults``."""
    present = set(df.columns)
    missing = {
        name: F.lit(value).cast(dtype)
        for name, (dtype, value) in defaults.items()
        if name not in present
    }
    return df.withColumns(missing) if missing else df


def strict_done(data_type: T.DataType) -> Column:
    """``done`` as a boolean: a boolean as is, the integers 1 and 0, anything else null."""
    done = F.col("done")
    if isinstance(data_type, T.BooleanType):
        return done
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.when(done == 1, F.lit(True)).when(done == 0, F.lit(False))
    return F.lit(None).cast("boolean")


def conform_input(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Give ``df`` every column of ``columns``: missing ones become typed nulls.

    Time columns stay as they are (text or timestamp); ``done`` is made strict.
    """
    df = ensure_columns(df, {c: (t, None) for c, t in columns.items()})
    if "done" in columns:
        df = df.withColumn("done", strict_done(df.schema["done"].dataType))
    return df
