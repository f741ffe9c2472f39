"""Postings of flats: which of them offer the same flat, which other flats one
compares with, and samples that stay the same when the table changes around them."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.listings import LISTING_OUTLIER_REPAIR_SQL, repaired
from quarry.sources.tables import materialize, read_table

FLAT = ["neighbourhood", "unified", "size", "bedrooms", "bathrooms", "price"]


def building_key(name: Column) -> Column:
    """What two spellings of one building's name share: white space at the ends
    and case do not count, accents and inner spaces do."""
    return F.upper(F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+\z", "")))


def repeated_postings(listings: DataFrame) -> DataFrame:
    """Per listing its building in the most frequent spelling, the first listing
    of the same flat and how many there are.

    A listing without a building is a flat of its own. Both lookups hold one
    row per key and are grouped before they are joined, so a flat or a name
    that fills much of the table is split over tasks like any other."""
    listings = listings.select("listing_id", "building", *[c for c in FLAT if c != "unified"]).withColumn("name", building_key(F.col("building")))
    spellings = listings.where("name IS NOT NULL").groupBy("name", "building").agg(F.count("*").alias("n"))
    names = spellings.groupBy("name").agg(F.min_by("building", F.struct(-F.col("n"), "building")).alias("unified"))
    listings = listings.join(names, "name", "left")
    flats = listings.where("unified IS NOT NULL").groupBy(*FLAT).agg(F.min("listing_id").alias("first"), F.count("*").alias("rows"))
    same = reduce(and_, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in FLAT])
    matched = listings.alias("a").join(flats.where("rows > 1").alias("b"), same, "left")
    first = F.coalesce("b.first", "a.listing_id")
    return matched.select("a.listing_id", F.col("a.unified").alias("building"), first.alias("first_listing"),
                          F.coalesce("b.rows", F.lit(1)).cast("long").alias("postings"), (F.col("a.listing_id") != first).alias("repost"))


def comparable_flats(listings: DataFrame, flats: DataFrame, k: int = 5) -> DataFrame:
    """Per listing the ``k`` flats of its neighbourhood and number of bedrooms
    that are nearest in size (ties to the smaller id), and the price that their
    median price per area suggests.

    ``listings`` has id, neighbourhood, bedrooms, size and price; ``flats`` is
    the outcome of ``repeated_postings``. All listings of one size have the same
    nearest flats, but for their own. So flats are ranked once per size: each
    size keeps its first ``k`` + 1 flats, and a size looks at as many
    neighbouring sizes on either side. No two listings are paired otherwise.
    """
    place = ["neighbourhood", "bedrooms"]
    rows = materialize(listings.select("listing_id", *place, "size", "price").join(flats.select("listing_id", "first_listing", "repost"), "listing_id"), "flats")
    rank = F.row_number().over(Window.partitionBy(*place, "size").orderBy("listing_id"))
    offers = rows.where("NOT repost AND size > 0").withColumn("rank", rank).where(F.col("rank") <= k + 1)
    flat = F.struct("listing_id", (F.col("price") / F.col("size")).alias("rate"))
    offered = offers.groupBy(*place, "size").agg(F.collect_list(flat).alias("flats"))
    # the sizes on offer are numbered; one that only repeated postings have lies between two numbers
    sizes = rows.where("size > 0").select(*place, "size").distinct().join(offered, [*place, "size"], "left")
    sizes = materialize(sizes.withColumn("number", F.count("flats").over(Window.partitionBy(*place).orderBy("size"))), "sizes")
    near = sizes.select(*place, "size", F.explode(F.sequence(F.col("number") - k, F.col("number") + k + 1)).alias("number"))
    offered = sizes.where("flats IS NOT NULL").select(*place, "number", F.col("size").alias("other"), F.explode("flats").alias("flat"))
    found = near.join(offered, [*place, "number"]).select(*place, "size", F.struct(F.round(F.abs(F.col("size") - F.col("other")), 6).alias("apart"), "flat.*").alias("flat"))
    nearest = found.groupBy(*place, "size").agg(F.slice(F.array_sort(F.collect_list("flat")), 1, k + 1).alias("nearest"))
    chosen = F.slice(F.filter("nearest", lambda f: f["listing_id"] != F.col("first_listing")), 1, k)
    priced = rows.join(nearest, [*place, "size"], "left").withColumn("chosen", F.coalesce(chosen, F.array()))
    rates, n = F.array_sort(F.transform("chosen", lambda f: f["rate"])), F.size("chosen")
    middle = (F.get(rates, F.floor((n - 1) / 2).cast("int")) + F.get(rates, F.floor(n / 2).cast("int"))) / 2
    return priced.select("listing_id", "price", F.transform("chosen", lambda f: f["listing_id"]).alias("comparables"),
                         F.when(n > 0, middle * F.col("size")).alias("suggested_price"))


def sample_fraction(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Each row with probability ``fraction``, by its ``key`` and ``seed`` alone:
    neither partitioning nor other rows change whether it is drawn. Nothing is
    sorted or shuffled."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) / float(1 << 53)
    return df.where(place < fraction)


def listing_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """Which listings offer a flat that was posted before, under any spelling of its building."""
    return repeated_postings(read_table(spark, root, "listings"))


def listing_comparables(spark: SparkSession, root: str) -> DataFrame:
    """The five flats most like each listing and the price they suggest."""
    listings = read_table(spark, root, "listings")
    return comparable_flats(repaired(listings), repeated_postings(listings))


def listing_sample_fraction(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 128) -> DataFrame:
    """A fifth of all listings, drawn by their ids."""
    return sample_fraction(read_table(spark, root, "listings"), "listing_id", fraction, seed)


LISTING_DEDUPLICATION_SQL = r"""
WITH named AS (
    SELECT *, upper(lower(regexp_replace(building, '^\s+|\s+$', '', 'g'))) AS name FROM listings
), spellings AS (
    SELECT name, building, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, building) AS place
    FROM named WHERE name IS NOT NULL GROUP BY name, building
), unified AS (
    SELECT n.* EXCLUDE (building), s.building, CASE WHEN s.building IS NULL THEN n.listing_id END AS alone
    FROM named n LEFT JOIN spellings s ON n.name = s.name AND s.place = 1
), flats AS (
    SELECT *, min(listing_id) OVER flat AS first_listing, count(*) OVER flat AS postings
    FROM unified WINDOW flat AS (PARTITION BY neighbourhood, building, alone, size, bedrooms, bathrooms, price)
)
SELECT listing_id, building, first_listing, postings, listing_id <> first_listing AS repost FROM flats
"""

LISTING_COMPARABLES_SQL = f"""
WITH r AS (
    SELECT l.listing_id, l.neighbourhood, l.bedrooms, o.size, o.price, f.first_listing, f.repost
    FROM listings l JOIN ({LISTING_OUTLIER_REPAIR_SQL}) o USING (listing_id) JOIN ({LISTING_DEDUPLICATION_SQL}) f USING (listing_id)
), c AS (
    SELECT a.listing_id, a.size, b.listing_id AS other, b.price / b.size AS rate,
           row_number() OVER (PARTITION BY a.listing_id ORDER BY round(abs(a.size - b.size), 6), b.listing_id) AS place
    FROM r a JOIN r b ON a.neighbourhood = b.neighbourhood AND a.bedrooms = b.bedrooms AND a.first_listing <> b.first_listing
    WHERE NOT b.repost AND a.size > 0 AND b.size > 0
), g AS (
    SELECT listing_id, list(other ORDER BY place) AS comparables, median(rate) * any_value(size) AS suggested_price
    FROM c WHERE place <= 5 GROUP BY listing_id
)
SELECT listing_id, price, coalesce(comparables, []) AS comparables, suggested_price FROM r LEFT JOIN g USING (listing_id)
"""
