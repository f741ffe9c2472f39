"""Prices of flats in buildings that a model has never seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.linear import gram_sums, predict, solve
from quarry.plans.listing_postings import repeated_postings
from quarry.plans.listings import SIZE_FLOOR, impute_bathrooms
from quarry.sources.reports import save_report
from quarry.sources.tables import materialize, read_table

FOLDS = 5
FEATURES = ["log_size", "log_rate", "bedrooms", "bathrooms"]


def new_building_prices(listings: DataFrame, buildings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(prices, quality): a price for every listing with a building, by a model
    fitted on other buildings, and R² of each fold's model on the listings it
    was fitted on and on those it priced.

    Buildings are dealt into folds by name. A fold's model knows the size, the
    rooms and what an area costs in the neighbourhood, by the prices of the
    other folds. Sizes too small to be true are replaced by the median size for
    as many bedrooms. ``buildings`` has listing_id and the building's one name.
    """
    rows = impute_bathrooms(listings).select("listing_id", "neighbourhood", "bedrooms", F.coalesce("bathrooms", F.lit(0)).alias("bathrooms"), "size", "price")
    usual = rows.where(F.col("size") >= SIZE_FLOOR).groupBy("bedrooms").agg(F.median("size").alias("usual_size"))
    size = F.when(F.col("size") >= SIZE_FLOOR, F.col("size")).otherwise(F.coalesce("usual_size", F.lit(float(SIZE_FLOOR))))
    rows = rows.join(buildings.where("building IS NOT NULL").select("listing_id", "building"), "listing_id").join(usual, "bedrooms", "left")
    rows = rows.withColumn("size", size).withColumn("own", F.pmod(F.xxhash64("building"), F.lit(FOLDS)).cast("int") + 1)
    # each listing takes part in the model of every fold: in four to fit, in its own to be priced
    uses = materialize(rows.drop("usual_size").withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(FOLDS)))), "fold-uses")
    known = uses.where("fold != own AND price > 0")
    rate = F.median(F.col("price") / F.col("size"))
    near = known.groupBy("fold", "neighbourhood").agg(rate.alias("near_rate"))
    overall = uses.where("fold != own").groupBy("fold").agg(F.median(F.when(F.col("price") > 0, F.col("price") / F.col("size"))).alias("rate"), F.median("price").alias("usual_price"))
    uses = uses.join(near, ["fold", "neighbourhood"], "left").join(overall, "fold", "left")
    uses = uses.withColumn("log_size", F.ln("size")).withColumn("log_rate", F.ln(F.coalesce("near_rate", "rate")))
    uses = materialize(uses.withColumn("log_price", F.when(F.col("price") > 0, F.ln("price"))), "fold-features")
    estimate = F.lit(None).cast("double")
    for fold, sums in gram_sums(uses.where("fold != own"), FEATURES, "log_price", "fold").items():
        estimate = F.when(F.col("fold") == fold, F.exp(predict(solve(sums["G"], sums["b"]), FEATURES))).otherwise(estimate)
    priced = uses.withColumn("predicted_price", F.coalesce(estimate, "usual_price"))
    r2 = 1 - F.try_divide(F.avg((F.col("price") - F.col("predicted_price")) ** 2), F.var_pop("price"))
    quality = priced.groupBy("fold", (F.col("fold") != F.col("own")).alias("fitted")).agg(F.count("*").alias("listings"), r2.alias("r2"))
    prices = priced.where("fold = own").select("listing_id", "building", "fold", F.col("price").alias("actual_price"), "predicted_price")
    return prices, quality


def listing_new_building_prices(spark: SparkSession, root: str) -> DataFrame:
    """What flats cost in buildings new to the market. R² per fold is saved as a report."""
    listings = read_table(spark, root, "listings")
    prices, quality = new_building_prices(listings, repeated_postings(listings))
    save_report(quality, "listing-new-buildings")
    return prices
