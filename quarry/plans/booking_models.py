"""Destination models for bookings: a class-balanced stacked feature, the
wide per-account feature table and a ranked destination classifier.

Every lookup and encoder is learned from training accounts (known
destination) and applied to all accounts. Encoders and models are Spark ML
stages, so fitting runs over the distributed rows; rankings are taken from
the probability vector with a per-account window over at most K classes.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import scalar as S
from quarry.plans.bookings import (activity_profile, class_weights, clean_signups, median_lookup, per_account,
                                   popularity_ranking, population_join, training_accounts)
from quarry.sources.reports import save_figures
from quarry.sources.tables import csv_sink, materialize, read_table, shared_folder

log = logging.getLogger(__name__)

LABEL = "country_destination"
STACK_COLUMNS = ["gender", "signup_flow", "first_browser", "first_affiliate_tracked", "first_device_type",
                 "signup_method", "affiliate_channel", "affiliate_provider", "language", "signup_app"]
LOOKUP_COLUMNS = ["first_browser", "language", "affiliate_provider"]
HOLDOUT_BUCKETS = 5
TOP = 5


def _categorical_stages(columns: list[str], prefix: str):
    idx = [StringIndexer(inputCol=f"{prefix}{c}", outputCol=f"{prefix}{c}_i", handleInvalid="keep",
                         stringOrderType="alphabetAsc") for c in columns]
    ohe = OneHotEncoder(inputCols=[f"{prefix}{c}_i" for c in columns],
                        outputCols=[f"{prefix}{c}_v" for c in columns], handleInvalid="keep", dropLast=False)
    return idx, ohe, [f"{prefix}{c}_v" for c in columns]


def _as_text(df: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    return df.select("*", *[F.col(c).cast("string").alias(f"{prefix}{c}") for c in columns])


def stacked_feature(signups: DataFrame, learn: F.Column | None = None) -> DataFrame:
    """Class-balanced multinomial logistic regression on ten raw signup
    columns (categories, NULL and unseen values allowed), fitted on
    training accounts (those with ``learn``) and applied to every account."""
    s = _as_text(signups.withColumn("gender", S.lower_text("gender"))
                 .withColumn("language", S.recode_language("language")), STACK_COLUMNS, "c_")
    train = class_weights(training_accounts(s).where(F.lit(True) if learn is None else learn))
    idx, ohe, vecs = _categorical_stages(STACK_COLUMNS, "c_")
    lab = StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="x", labelCol="label", weightCol="weight", family="multinomial",
                            regParam=0.001, maxIter=100)
    model = Pipeline(stages=[*idx, ohe, VectorAssembler(inputCols=vecs, outputCol="x"), lab, lr]).fit(train)
    classes = model.stages[-2].labels
    scored = model.transform(s.withColumn(LABEL, F.lit(classes[0])))
    names = F.array(*[F.lit(c) for c in classes])
    return scored.select("id", F.element_at(names, F.col("prediction").cast("int") + 1).alias("weighted_feature"))


def crossed_stacked_feature(signups: DataFrame, learn: F.Column) -> DataFrame:
    """The stacked feature as seen by accounts it was not fitted on: two models
    learn from half of the accounts each and judge those of the other half, so
    the feature says as much about fitted accounts as about new ones."""
    half = F.pmod(F.xxhash64("id", F.lit(29)), F.lit(2))
    parts = [stacked_feature(signups, learn & (half != i)).where(half == i) for i in (0, 1)]
    return parts[0].unionByName(parts[1])


def destination_lookups(known: DataFrame, destinations: DataFrame, buckets: DataFrame) -> DataFrame:
    """What accounts in ``known`` with the same browser, language or affiliate
    chose: the median distance and language distance of their destinations."""
    joined = population_join(known, destinations, buckets)
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in LOOKUP_COLUMNS])).alias("s")
    return joined.select("distance_km", "language_levenshtein_distance", values).where("s.value IS NOT NULL").groupBy("s.column", "s.value").agg(
        F.median("distance_km").alias("distance"), F.median("language_levenshtein_distance").alias("language_distance"))


def age_mates(buckets: DataFrame) -> DataFrame:
    """How many people of an age group and gender live in each destination; as
    many columns as there are destinations."""
    known = buckets.select(F.col("age_bucket").alias("age_group"), "gender", "country_destination", "population_in_thousands")
    wide = known.groupBy("age_group", "gender").pivot("country_destination").agg(F.sum("population_in_thousands"))
    return wide.select("age_group", "gender", *[F.col(f"`{c}`").alias(f"age_mates_{c}") for c in wide.columns[2:]])


def user_features(signups: DataFrame, sessions: DataFrame, destinations: DataFrame, buckets: DataFrame, learn: F.Column | None = None) -> DataFrame:
    """One wide row per account: cleaned signup fields, calendar parts, session
    statistics and action-type counts (NULL without sessions), people of the
    same age and gender in each destination, median ages and destination
    distances per category, and the stacked destination feature.

    What is learned comes from accounts with a known destination only, and of
    these from those for which ``learn`` holds."""
    learn = F.lit(True) if learn is None else learn
    clean = clean_signups(signups)
    cal = clean.select("id", *S.calendar_parts("date_account_created", "account_created"),
                       *S.calendar_parts("first_active", "first_active"),
                       S.device_group("first_device_type").alias("global_device"))
    known = training_accounts(clean).where(learn)
    lookups = median_lookup(known, LOOKUP_COLUMNS, "age").join(destination_lookups(known, destinations, buckets), ["column", "value"], "left")
    lookups = materialize(lookups, "booking-lookups")
    out = clean.join(per_account(cal), "id", "left").join(per_account(activity_profile(signups, sessions)), "id", "left").join(age_mates(buckets), ["age_group", "gender"], "left")
    for c in LOOKUP_COLUMNS:
        lk = lookups.where(F.col("column") == c).select(F.col("value").alias(c), F.col("median_age").alias(f"{c}_median_age"),
                                                        F.col("distance").alias(f"{c}_distance"), F.col("language_distance").alias(f"{c}_language_distance"))
        out = out.join(lk, c, "left")  # one row per value of c
    return out.join(per_account(crossed_stacked_feature(signups, learn)), "id", "left")


def holdout_flag(key: str = "id", seed: int = 11) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(HOLDOUT_BUCKETS)) == 0


def ranking_columns(features: DataFrame) -> tuple[list[str], list[str]]:
    """The categories and the numbers that the destination classifier reads."""
    cats = ["gender", "signup_method", "language", "affiliate_channel", "affiliate_provider",
            "first_affiliate_tracked", "signup_app", "first_device_type", "first_browser", "age_group",
            "global_device", "weighted_feature", "signup_flow"]
    nums = [c for c, t in features.dtypes
            if t in ("int", "bigint", "double", "float") and c not in ("signup_flow", "timestamp_first_active")
            and not c.startswith("c_")]
    return cats, nums


def ranking_model(features: DataFrame, use: set[str] | None = None):
    """Fit the destination classifier on training accounts outside the
    hold-out; returns the model, the class labels and the feature frame. With
    ``use`` it reads only these features."""
    cats, nums = ([c for c in columns if use is None or c in use] for columns in ranking_columns(features))
    f = _as_text(features, cats, "k_")
    idx, ohe, vecs = _categorical_stages(cats, "k_")
    filled = [f"{c}__f" for c in nums]
    imp = Imputer(inputCols=nums, outputCols=filled, strategy="median")
    asm = VectorAssembler(inputCols=vecs + filled, outputCol="x", handleInvalid="keep")
    lab = StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="x", labelCol="label", family="multinomial", regParam=0.01,
                            elasticNetParam=0.0, maxIter=100, standardization=True)
    train = f.where(F.col(LABEL).isNotNull() & ~holdout_flag())
    encoders = [*idx, *([ohe] if cats else []), *([imp] if nums else [])]
    model = Pipeline(stages=[*encoders, asm, lab, lr]).fit(train)
    return model, model.stages[-2].labels, f


def top_destinations(model, classes: list[str], rows: DataFrame, k: int = TOP) -> DataFrame:
    """The k most likely destinations per account, ties to the class that
    sorts first."""
    scored = model.transform(rows.withColumn(LABEL, F.coalesce(F.col(LABEL), F.lit(classes[0]))))
    names = F.array(*[F.lit(c) for c in classes])
    cells = scored.select("id", F.posexplode(vector_to_array("probability")).alias("c", "p")).select(
        "id", F.element_at(names, F.col("c") + 1).alias("country"), "p")
    w = Window.partitionBy("id").orderBy(F.col("p").desc(), F.col("country"))
    return (cells.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("id", "country", "rank"))


def mean_ndcg(ranked: DataFrame, truth: DataFrame) -> float | None:
    """Mean NDCG@5 with one relevant destination: 1 / log2(rank + 1) when
    the true destination is ranked, else 0."""
    hit = ranked.join(per_account(truth), (ranked["id"] == truth["tid"]) & (ranked["country"] == truth["truth"]))
    gains = truth.join(per_account(hit.select(F.col("tid").alias("hid"), "rank")), truth["tid"] == F.col("hid"), "left")
    return gains.agg(F.avg(F.coalesce(1.0 / F.log2(F.col("rank") + 1.0), F.lit(0.0)))).first()[0]


def destination_ranking(signups: DataFrame, sessions: DataFrame, destinations: DataFrame, buckets: DataFrame) -> tuple[DataFrame, dict]:
    """Five ranked destinations per scoring account, with NDCG@5 of the model
    and of the popularity ranking on training and hold-out accounts. Nothing is
    learned from the destinations of hold-out accounts."""
    feats = materialize(user_features(signups, sessions, destinations, buckets, ~holdout_flag()), "booking-features")
    model, classes, f = ranking_model(feats)
    scoring = f.where(F.col(LABEL).isNull())
    known = f.where(F.col(LABEL).isNotNull())
    report = {}
    for part, rows in (("train", known.where(~holdout_flag())), ("holdout", known.where(holdout_flag()))):
        truth = rows.select(F.col("id").alias("tid"), F.col(LABEL).alias("truth"))
        report[f"ndcg_{part}"] = mean_ndcg(top_destinations(model, classes, rows), truth)
        top = [r[0] for r in popularity_ranking(training_accounts(signups).where(~holdout_flag()))
               .where(F.col("rank") <= TOP).orderBy("rank").select(LABEL).collect()]  # five names
        pop_ranked = rows.select("id", F.posexplode(F.array(*[F.lit(c) for c in top])).alias("r", "country")
                                 ).select("id", "country", (F.col("r") + 1).alias("rank"))
        report[f"ndcg_popularity_{part}"] = mean_ndcg(pop_ranked, truth)
    return top_destinations(model, classes, scoring), report


def write_predictions(ranked: DataFrame, path: str) -> str:
    """UTF-8 CSV with header id,country: five lines per account in rank order,
    accounts in order over as many files as the size asks for."""
    return csv_sink(ranked.repartitionByRange("id").sortWithinPartitions("id", "rank").select("id", "country"), path)


# --------------------------------------------------------------------- jobs

def booking_stacked_feature(spark: SparkSession, root: str) -> DataFrame:
    return stacked_feature(read_table(spark, root, "signups"))


def booking_tables(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in ("signups", "web_sessions", "destinations", "age_gender_bkts")]


def booking_user_features(spark: SparkSession, root: str) -> DataFrame:
    return user_features(*booking_tables(spark, root))


def booking_destination_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The five most likely destinations of every account without one. They are
    also written as CSV, and the scores of the ranking as a report."""
    ranked, figures = destination_ranking(*booking_tables(spark, root))
    ranked = materialize(ranked, "booking-ranking")
    save_figures(spark, "booking-destination-ranking", figures)
    log.info("predictions: %s", write_predictions(ranked, shared_folder(spark, "booking-predictions")))
    return ranked
