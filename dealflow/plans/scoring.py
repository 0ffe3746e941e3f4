"""Win-chance scoring of open deals, learned from closed won and lost deals.

A logistic regression (Spark ML, trained with distributed tree aggregation)
uses what is known about a deal while it is open: its value, currency,
pipeline and stage, product count, reported activity counts and the
activities actually linked to it. Labels come from the current version of
each closed deal: status exactly ``won`` is 1, exactly ``lost`` is 0.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.operators.filters import is_done, status_is
from dealflow.operators.versions import latest_version_any

NUMERIC_FEATURES = [
    "log_value",
    "products_count",
    "activities_count",
    "done_activities_count",
    "linked_activities",
    "linked_done",
]
CATEGORICAL_FEATURES = ["currency", "pipeline", "stage"]


def deal_features(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Current deals with the model's input columns and a label for closed ones."""
    current = latest_version_any(deals, "id", "update_time")
    linked = activities.where(F.col("deal_id").isNotNull()).groupBy("deal_id").agg(
        F.count_distinct("id").alias("linked_activities"),
        F.count_distinct(F.when(is_done(), F.col("id"))).alias("linked_done"),
    )
    feats = current.join(linked, current["id"] == linked["deal_id"], "left").select(
        "id",
        "org_id",
        "owner_id",
        "status",
        F.log1p(F.greatest(F.coalesce("value", F.lit(0.0)), F.lit(0.0))).alias("log_value"),
        *[F.col(c).cast("double").alias(c) for c in ["products_count", "activities_count", "done_activities_count"]],
        F.coalesce("linked_activities", F.lit(0)).cast("double").alias("linked_activities"),
        F.coalesce("linked_done", F.lit(0)).cast("double").alias("linked_done"),
        F.coalesce(F.col("currency"), F.lit("")).alias("currency"),
        F.coalesce(F.col("pipeline_id").cast("string"), F.lit("")).alias("pipeline"),
        F.coalesce(F.col("stage_id").cast("string"), F.lit("")).alias("stage"),
        F.when(status_is("won"), F.lit(1.0)).when(status_is("lost"), F.lit(0.0)).alias("label"),
    )
    return feats


def outcome_pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    imputer = Imputer(inputCols=NUMERIC_FEATURES, outputCols=[f"{c}_f" for c in NUMERIC_FEATURES])
    assembler = VectorAssembler(
        inputCols=[f"{c}_f" for c in NUMERIC_FEATURES] + [f"{c}_vec" for c in CATEGORICAL_FEATURES],
        outputCol="features",
    )
    model = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, model])


def train_outcome_model(features: DataFrame) -> PipelineModel:
    """Fit the pipeline on closed deals (rows with a label)."""
    return outcome_pipeline().fit(features.where(F.col("label").isNotNull()))


def score_deals(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("id", "owner_id", "org_id", vector_to_array("probability")[1].alias("win_score"))


def deal_outcome_scoring(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Score each current open deal with its learned chance of being won."""
    features = deal_features(deals, activities)
    model = train_outcome_model(features)
    return score_deals(model, features.where(status_is("open")))
