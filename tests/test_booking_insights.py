"""Comparisons of accounts against reference SQL, and their odd cases."""

from __future__ import annotations

import os

import pytest

from quarry.plans import booking_insights as I
from tests.oracle import assert_matches

CASES = [(I.booking_population_shift, I.BOOKING_POPULATION_SHIFT_SQL, ["feature"]),
         (I.session_action_combinations, I.SESSION_ACTION_COMBINATIONS_SQL, ["actions"])]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, job, sql, key, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, root), sql, root, key)


def test_without_accounts_to_compare(spark, sf001):
    signups = spark.read.parquet(f"{sf001}/signups.parquet")
    sessions = spark.read.parquet(f"{sf001}/web_sessions.parquet")
    for part in ("country_destination IS NULL", "country_destination IS NOT NULL", "false"):
        shift = I.population_shift(signups.where(part), sessions).collect()
        assert len(shift) == 12 and all(r["shift"] is None and r.unseen_share is None for r in shift)
    assert I.action_combinations(signups.where("false"), sessions).count() == 0


def test_combinations_of_few_accounts(spark):
    signups = spark.createDataFrame([("a", "FR"), ("b", "NDF"), ("c", "US"), ("d", None)], "id string, country_destination string")
    # made-up sessions: repeated actions and unknown ones count for nothing
    acts = {"a": "xyzx", "b": "xy", "c": "z", "d": "xyz"}
    sessions = spark.createDataFrame([(u, a) for u, own in acts.items() for a in own] + [("b", None), (None, "x")], "user_id string, action string")
    got = {"".join(r.actions): (r.accounts, r.booked, round(r.lift, 6)) for r in I.action_combinations(signups, sessions, common=2).collect()}
    assert got == {"x": (2, 1, 0.75), "y": (2, 1, 0.75), "z": (2, 2, 1.5), "xy": (2, 1, 0.75)}
