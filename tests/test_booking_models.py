"""Destination models: stacked feature, wide features and the ranked
classifier, checked by their laws and quality bars."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.plans import booking_models as M


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_stacked_feature_beats_chance_on_balanced_accuracy(spark, root):
    signups = spark.read.parquet(f"{root}/signups.parquet")
    sf = M.booking_stacked_feature(spark, root)
    assert sf.count() == signups.count() and sf.select("id").distinct().count() == sf.count()
    train = signups.where(F.col("country_destination").isNotNull()).select("id", "country_destination")
    classes = {r[0] for r in train.select("country_destination").distinct().collect()}
    assert {r[0] for r in sf.select("weighted_feature").distinct().collect()} <= classes
    j = train.join(sf, "id")
    recall = j.groupBy("country_destination").agg(
        F.avg((F.col("weighted_feature") == F.col("country_destination")).cast("double")).alias("r"))
    assert recall.agg(F.avg("r")).first()[0] > 1 / len(classes)


def test_user_features_one_row_per_account(spark, root):
    uf = M.booking_user_features(spark, root)
    n = spark.read.parquet(f"{root}/signups.parquet").count()
    assert uf.count() == n and uf.select("id").distinct().count() == n
    users = spark.read.parquet(f"{root}/web_sessions.parquet").select(F.col("user_id").alias("id")).distinct()
    without = uf.join(users, "id", "left_anti")
    assert without.where(F.col("sessions").isNotNull()).count() == 0
    # people of the account's age and gender, and what others with its language chose
    buckets = spark.read.parquet(f"{root}/age_gender_bkts.parquet").where("country_destination = 'FR'")
    mates = uf.join(buckets.select(F.col("age_bucket").alias("age_group"), "gender", "population_in_thousands"), ["age_group", "gender"])
    assert mates.count() > 0 and mates.where("age_mates_FR != population_in_thousands").count() == 0
    chosen = uf.where("language = 'en'").join(spark.read.parquet(f"{root}/destinations.parquet"), "country_destination")
    assert uf.where("language = 'en'").select("language_distance").distinct().count() == 1
    assert uf.where("language = 'en'").first().language_distance == chosen.agg(F.median("distance_km")).first()[0]


def test_destinations_of_the_hold_out_change_no_feature(spark, root):
    signups, *others = M.booking_tables(spark, root)
    other = F.when(M.holdout_flag() & F.col("country_destination").isNotNull(), F.lit("NDF")).otherwise(F.col("country_destination"))
    rows = [M.user_features(df, *others, ~M.holdout_flag()).drop("country_destination") for df in (signups, signups.withColumn("country_destination", other))]
    assert rows[0].exceptAll(rows[1]).count() == 0


def test_ranking_has_five_distinct_destinations_and_beats_popularity(spark, root):
    s = spark.read.parquet(f"{root}/signups.parquet")
    ranked, report = M.destination_ranking(*M.booking_tables(spark, root))
    per = ranked.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("country").alias("d"),
                                   F.collect_set("rank").alias("ranks")).collect()
    scoring = s.where(F.col("country_destination").isNull()).count()
    assert len(per) == scoring
    assert all(r["n"] == 5 and r["d"] == 5 and sorted(r["ranks"]) == [1, 2, 3, 4, 5] for r in per)
    assert report["ndcg_holdout"] > report["ndcg_popularity_holdout"], report
    path = os.path.join(tempfile.mkdtemp(prefix="quarry-rank-"), "pred")
    M.write_predictions(ranked, path)
    back = spark.read.option("header", True).csv(path)
    assert back.columns == ["id", "country"] and back.count() == 5 * scoring


def test_no_table_of_accounts_is_gathered_for_a_broadcast(spark, root, monkeypatch):
    monkeypatch.setattr(M, "crossed_stacked_feature", lambda signups, learn: signups.select("id", F.col("language").alias("weighted_feature")))
    plan = M.user_features(*M.booking_tables(spark, root))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [id#" in plan and "BroadcastHashJoin [id#" not in plan
