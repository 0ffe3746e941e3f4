"""Organization and user dimensions that name scorecard rows.

A dimension is the set of distinct ``(id, name)`` pairs as stored: an id that
carries two names yields two pairs, and so repeats the rows it names. A
dimension without an ``id`` or ``name`` column counts as empty. Dimensions are
small next to the facts; Spark broadcasts them when their measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge
join otherwise, so no hint is forced here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_dimension(df: DataFrame, id_name: str, name_name: str) -> DataFrame:
    """Distinct ``(id, name)`` pairs renamed to ``id_name`` and ``name_name``."""
    if not {"id", "name"}.issubset(df.columns):
        return df.sparkSession.createDataFrame([], f"{id_name} bigint, {name_name} string")
    return (
        df.select(F.col("id").cast("bigint").alias(id_name), F.col("name").cast("string").alias(name_name))
        .distinct()
    )


def distinct_organizations(organizations: DataFrame) -> DataFrame:
    """Distinct organization ``(id, name)`` pairs, names compared exactly."""
    return distinct_dimension(organizations, "organization_id", "organization_name")


def distinct_users(users: DataFrame) -> DataFrame:
    """Distinct user ``(id, name)`` pairs, names compared exactly."""
    return distinct_dimension(users, "user_id", "user_name")


def _join_names(df: DataFrame, dimension: DataFrame, key: str, id_name: str, name_name: str, by: Sequence[str]) -> DataFrame:
    if not by:
        dim = distinct_dimension(dimension, id_name, name_name)
        return df.join(dim, df[key] == dim[id_name], "left")
    own = [F.col("id").cast("bigint").alias(id_name), F.col("name").cast("string").alias(name_name)]
    dim = dimension.select(*own, *[F.col(b).alias(f"named_{b}") for b in by]).distinct()
    same = [df[b] == dim[f"named_{b}"] for b in by]
    return df.join(dim, [df[key] == dim[id_name], *same], "left").drop(*[f"named_{b}" for b in by])


def join_organizations(df: DataFrame, organizations: DataFrame, key: str = "org_id", by: Sequence[str] = ()) -> DataFrame:
    """Left-join the distinct organization pairs on ``key``; unmatched keys get null id and name.

    Only organizations with the same values in the columns ``by`` match.
    """
    return _join_names(df, organizations, key, "organization_id", "organization_name", by)


def join_users(df: DataFrame, users: DataFrame, key: str = "owner_id", by: Sequence[str] = ()) -> DataFrame:
    """Left-join the distinct user pairs on ``key``, as :func:`join_organizations` does."""
    return _join_names(df, users, key, "user_id", "user_name", by)


def dimension_name_conflicts(organizations: DataFrame, users: DataFrame) -> DataFrame:
    """Ids carrying two or more distinct names (null counting as one), per dimension."""

    def conflicts(df: DataFrame, dimension: str) -> DataFrame:
        pairs = df.select(F.col("id").cast("bigint").alias("id"), F.col("name")).distinct()
        return (
            pairs.groupBy("id")
            .agg(
                F.count(F.lit(1)).alias("name_count"),
                F.array_sort(F.collect_list("name")).alias("names"),
            )
            .where(F.col("name_count") >= 2)
            .select(F.lit(dimension).alias("dimension"), "id", "name_count", "names")
        )

    return conflicts(organizations, "organization").unionByName(conflicts(users, "user"))


# DuckDB SQL stating what the queries above return, used to check the Spark plans.
DISTINCT_ORGANIZATIONS_SQL = "SELECT DISTINCT id AS organization_id, name AS organization_name FROM organizations"
DISTINCT_USERS_SQL = "SELECT DISTINCT id AS user_id, name AS user_name FROM crm_users"

DIMENSION_NAME_CONFLICTS_SQL = """
SELECT dimension, id, CAST(count(*) AS BIGINT) AS name_count,
       coalesce(list_sort(list(name) FILTER (WHERE name IS NOT NULL)), []) AS names
FROM (SELECT DISTINCT 'organization' AS dimension, id, name FROM organizations
      UNION ALL SELECT DISTINCT 'user', id, name FROM crm_users) p
GROUP BY dimension, id HAVING count(*) >= 2
"""
