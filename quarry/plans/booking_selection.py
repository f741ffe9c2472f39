"""Which account features help to rank booking destinations."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking_importance import ranking_importance
from quarry.plans.booking_models import (LABEL, TOP, booking_tables, holdout_flag, mean_ndcg, ranking_columns, ranking_model,
                                         top_destinations, user_features)
from quarry.sources.reports import save_figures, save_report
from quarry.sources.tables import materialize


def feature_importance(features: DataFrame) -> DataFrame:
    """Drop in NDCG@5 on hold-out accounts when a feature is shuffled among them."""
    model, classes, rows = ranking_model(features)
    held = rows.where(F.col(LABEL).isNotNull() & holdout_flag())
    truth = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(LABEL)) - 1
    scored = model.transform(held.withColumn("truth", truth).withColumn(LABEL, F.lit(classes[0])))
    cats, nums = ranking_columns(features)
    encoder = next(s for s in model.stages if hasattr(s, "categorySizes"))
    # one more place per category for values that were not seen
    blocks = dict(zip(cats, [size + 1 for size in encoder.categorySizes])) | dict.fromkeys(nums, 1)
    classifier = model.stages[-1]
    return ranking_importance(scored.select("id", "truth", vector_to_array("x").alias("x")), "id", "x", "truth", blocks,
                              classifier.coefficientMatrix.toArray(), classifier.interceptVector.toArray(), k=TOP)


def booking_feature_selection(spark: SparkSession, root: str) -> DataFrame:
    """How much each account feature helps to rank destinations. The table is
    saved, the ranker is fitted again on the features that it keeps, and its
    scores on fitted and hold-out accounts are saved as a report."""
    features = materialize(user_features(*booking_tables(spark, root), ~holdout_flag()), "booking-features")
    importance = spark.read.parquet(save_report(feature_importance(features), "booking-feature-importance"))
    kept = {r.feature for r in importance.where("keep").collect()}  # one row per feature
    if kept:
        model, classes, rows = ranking_model(features, kept)
        figures = {}
        for part, chosen in (("fitted", ~holdout_flag()), ("holdout", holdout_flag())):
            own = rows.where(F.col(LABEL).isNotNull() & chosen)
            figures[f"ndcg_{part}"] = mean_ndcg(top_destinations(model, classes, own), own.select(F.col("id").alias("tid"), F.col(LABEL).alias("truth")))
        save_figures(spark, "booking-feature-selection", figures)
    return importance
