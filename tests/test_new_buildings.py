"""Prices for unseen buildings: nothing leaks, and they beat the usual price."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans.listing_postings import repeated_postings
from quarry.plans.new_buildings import FOLDS, new_building_prices


@pytest.fixture(scope="module")
def listings(spark, sf001):
    return spark.read.parquet(f"{sf001}/listings.parquet")


def test_prices_beat_the_neighbourhood_median(spark, listings):
    prices, quality = new_building_prices(listings, repeated_postings(listings))
    rows = prices.join(listings.select("listing_id", "neighbourhood"), "listing_id").toPandas()
    assert len(rows) == repeated_postings(listings).where("building IS NOT NULL").count() and rows.predicted_price.notna().all()
    assert rows.groupby("building").fold.nunique().max() == 1 and set(rows.fold) == set(range(1, FOLDS + 1))
    rows["usual"] = [rows.actual_price[(rows.fold != r.fold) & (rows.neighbourhood == r.neighbourhood)].median() for r in rows.itertuples()]
    rows = rows[(rows.actual_price > 0) & rows.usual.notna()]
    error = lambda guess: ((guess - rows.actual_price).abs() / rows.actual_price).mean()
    assert error(rows.predicted_price) < error(rows.usual)
    assert quality.count() == 2 * FOLDS and quality.where("fitted").agg(F.min("r2")).first()[0] > 0


def test_prices_of_a_fold_do_not_change_its_predictions(spark, listings):
    buildings = repeated_postings(listings)
    before = {r.listing_id: r for r in new_building_prices(listings, buildings)[0].collect()}
    own = spark.createDataFrame([(i,) for i, r in before.items() if r.fold == 2], "listing_id long").withColumn("own", F.lit(True))
    changed = listings.join(own, "listing_id", "left").withColumn("price", F.when(F.col("own"), F.col("price") * 3 + 7).otherwise(F.col("price"))).drop("own")
    after = {r.listing_id: r for r in new_building_prices(changed, buildings)[0].collect()}
    assert all(after[i].predicted_price == pytest.approx(r.predicted_price) for i, r in before.items() if r.fold == 2)
    assert any(after[i].predicted_price != pytest.approx(r.predicted_price) for i, r in before.items() if r.fold != 2)


def test_one_building_and_no_listings(listings):
    named = repeated_postings(listings)
    one = named.withColumn("building", F.lit("only"))
    assert all(r.predicted_price is None for r in new_building_prices(listings, one)[0].collect())
    assert new_building_prices(listings.where("false"), named)[0].count() == 0
