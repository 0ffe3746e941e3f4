"""Publishing tables: Parquet snapshots, spreadsheet-ready CSV and manifests.

Writes go to new folders: a snapshot is never overwritten by a plan that
reads it, because Spark would delete the input before reading it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell written when a published table is absent or empty.
EMPTY_CELL = "Sin datos"

# CSV options that keep text exactly: no trimming, empty cells unquoted, quotes doubled.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "false",
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def overwrite_snapshot(df: DataFrame, target: str) -> DataFrame:
    """Replace the contents of the Parquet table at ``target`` (created if absent); returns it read back."""
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def cell_text(c: Column, data_type: T.DataType) -> Column:
    """Render one cell as spreadsheet text; null is the empty string."""
    if isinstance(data_type, T.StringType):
        text = c
    elif isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(data_type, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = double_text(c)
    elif isinstance(data_type, (T.StructType, T.ArrayType, T.MapType, T.VariantType)):
        text = F.to_json(c)
    elif isinstance(data_type, T.BooleanType):
        text = F.when(c, F.lit("true")).when(~c, F.lit("false"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def double_text(c: Column) -> Column:
    """Shortest decimal text that reads back as the same double, never in exponent form.

    Spark switches to ``d.dddEn`` outside ``[1e-3, 1e7)``, at times with a digit more than it
    takes. Fewer digits are used where they read back the same, and are then moved across the
    decimal point by string operations, so no digit is lost or rounded.
    """
    plain = c.cast("string")
    parts = r"^(-?)([0-9])[.]?([0-9]*)[eE]([+-]?[0-9]+)$"
    fewer = [F.format_string(f"%.{n}e", c) for n in range(17)]
    shortest = F.coalesce(*(F.when(text.cast("double") == c, text) for text in fewer), plain)

    def expanded(text: Column) -> Column:
        sign = F.regexp_extract(text, parts, 1)
        digits = F.concat(F.regexp_extract(text, parts, 2), F.regexp_extract(text, parts, 3))
        digits = F.regexp_replace(digits, "(?<=[0-9])0+$", "")
        exp = F.regexp_extract(text, parts, 4).cast("int")
        n = F.length(digits)
        whole = F.when(n <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n))).otherwise(
            F.substr(digits, F.lit(1), exp + 1)
        )
        frac = F.when(n > exp + 1, F.substr(digits, exp + 2, n)).otherwise(F.lit("0"))
        large = F.concat(sign, whole, F.lit("."), frac)
        small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
        return F.when(exp >= 0, large).otherwise(small)

    # The text is made once, however often its parts are used.
    return F.when(plain.rlike(parts), F.transform(F.array(shortest), expanded)[0]).otherwise(plain)


def stringify(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every cell rendered as text (see :func:`cell_text`), columns in order; those of ``keep`` stay as they are."""
    return df.select(*[f.name if f.name in keep else cell_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def export_text_table(df: DataFrame, target: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV text with a header row; ``single_file`` only for small reports."""
    text = stringify(df)
    if single_file:
        text = text.coalesce(1)
    text.write.mode("overwrite").options(**CSV_OPTIONS).csv(target)


def export_empty_placeholder(spark: SparkSession, target: str) -> None:
    """Publish the single cell ``Sin datos`` for an absent or empty table."""
    spark.createDataFrame([], T.StructType([T.StructField(EMPTY_CELL, T.StringType())])).coalesce(1).write.mode(
        "overwrite"
    ).options(**CSV_OPTIONS).csv(target)


def publish_text(df: DataFrame | None, target: str) -> bool:
    """CSV export of ``df``, or the placeholder when it is absent or empty; returns whether data was written."""
    if df is None or df.isEmpty():
        spark = SparkSession.getActiveSession()
        export_empty_placeholder(spark, target)
        return False
    export_text_table(df, target)
    return True


def refresh_managed_columns(old: DataFrame, new: DataFrame, key: str, managed: list[str]) -> DataFrame:
    """New managed columns, with the other columns of ``old`` carried over by ``key`` (null when absent)."""
    kept = [c for c in old.columns if c not in managed and c != key]
    carried = old.select(key, *kept)
    return new.select(key, *[c for c in managed if c != key]).join(carried, key, "left")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Manifest with one row per table and its row count, each count one distributed aggregate."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
