"""Repeated postings against reference SQL, and laws of samples by id."""

from __future__ import annotations

import os

import pytest

from quarry.plans import listing_postings as P
from tests.oracle import assert_matches

SCHEMA = "listing_id long, size double, bedrooms int, bathrooms double, neighbourhood string, building string, price double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(P.listing_deduplication(spark, root), P.LISTING_DEDUPLICATION_SQL, root, ["listing_id"])
    assert_matches(P.listing_comparables(spark, root), P.LISTING_COMPARABLES_SQL, root, ["listing_id"])


def test_spellings_and_missing_values(spark):
    # made-up flats: four spellings of one name, one with an accent less, and two without a building
    names = ["Tour Élysée", " tour élysée\n", "TOUR ÉLYSÉE ", "Tour Élysée", "Tour Elysée", None, None]
    rows = [(i, 50.0, 2, None, "a", name, 1e6) for i, name in enumerate(names)]
    got = sorted(map(tuple, P.repeated_postings(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got[:4] == [(i, "Tour Élysée", 0, 4, i > 0) for i in range(4)]
    assert got[4:] == [(4, "Tour Elysée", 4, 1, False), (5, None, 5, 1, False), (6, None, 6, 1, False)]
    assert P.repeated_postings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sample_depends_on_id_and_seed_only(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "listing_id")
    drawn = lambda df, f, seed: {r.listing_id for r in P.sample_fraction(df, "listing_id", f, seed).collect()}
    one, other = drawn(ids, 0.2, 128), drawn(ids, 0.2, 129)
    assert abs(len(one) - 4000) <= 5 * (20_000 * 0.2 * 0.8) ** 0.5 + 1
    assert abs(len(one & other) - 800) < 150  # as two independent samples share
    assert drawn(ids.where("listing_id % 3 = 0").repartition(7), 0.2, 128) == {i for i in one if i % 3 == 0}
    assert not drawn(ids, 0.0, 128) and len(drawn(ids, 1.0, 128)) == 20_000


def test_comparables_leave_out_the_own_flat_and_reposts(spark):
    # made-up flats of one place: 1 and 2 are one flat, 3 has no size
    sizes = {1: 50.0, 2: 50.0, 3: 0.0, 4: 49.0, 5: 51.0, 6: 80.0, 7: 50.0}
    rows = [(i, "a", 1, size, 100.0 * i) for i, size in sizes.items()] + [(8, "b", 1, 50.0, 1.0)]
    listings = spark.createDataFrame(rows, "listing_id long, neighbourhood string, bedrooms int, size double, price double")
    flats = spark.createDataFrame([(i, 1 if i == 2 else i, i == 2) for i in range(1, 9)], "listing_id long, first_listing long, repost boolean")
    got = {r.listing_id: (r.comparables, r.suggested_price) for r in P.comparable_flats(listings, flats, k=2).collect()}
    assert {i: own for i, (own, _) in got.items()} == {1: [7, 4], 2: [7, 4], 3: [], 4: [1, 7], 5: [1, 7], 6: [5, 1], 7: [1, 4], 8: []}
    assert got[3][1] is None and got[1][1] == pytest.approx(50 * (700 / 50 + 400 / 49) / 2)
