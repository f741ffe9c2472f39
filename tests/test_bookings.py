"""Booking jobs against their DuckDB reference SQL, plus the laws each
result must keep."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.plans import bookings as B
from tests.conftest import duck
from tests.oracle import assert_matches

CASES = [
    (B.signup_cleaning, B.SIGNUP_CLEANING_SQL, ["id"]),
    (B.signup_calendar_features, B.SIGNUP_CALENDAR_FEATURES_SQL, ["id"]),
    (B.session_secs_stats, B.SESSION_SECS_STATS_SQL, ["user_id"]),
    (B.session_field_counts, B.SESSION_FIELD_COUNTS_SQL, ["user_id"]),
    (B.session_category_counts, B.SESSION_CATEGORY_COUNTS_SQL, ["user_id", "field", "value"]),
    (B.user_activity_profile, B.USER_ACTIVITY_PROFILE_SQL, ["id"]),
    (B.destination_counts_by_value, B.DESTINATION_COUNTS_BY_VALUE_SQL,
     ["column", "value", "country_destination"]),
    (B.destination_counts_by_combination, B.DESTINATION_COUNTS_BY_COMBINATION_SQL,
     ["key_name", "value1", "value2", "value3", "country_destination"]),
    (B.age_median_lookup, B.AGE_MEDIAN_LOOKUP_SQL, ["column", "value"]),
    (B.destination_population_join, B.DESTINATION_POPULATION_JOIN_SQL, ["id"]),
    (B.destination_attribute_medians, B.DESTINATION_ATTRIBUTE_MEDIANS_SQL,
     ["column", "value", "country_destination", "attribute"]),
    (B.booking_class_weights, B.BOOKING_CLASS_WEIGHTS_SQL, ["id"]),
    (B.booking_popularity_ndcg, B.BOOKING_POPULARITY_NDCG_SQL, ["accounts"]),
    (B.signup_value_counts, B.SIGNUP_VALUE_COUNTS_SQL, ["column", "value"]),
    (B.booking_top5_export, B.BOOKING_TOP5_EXPORT_SQL, ["id", "rank"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, key, folder):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, root), sql, root, key)


def test_age_examples(spark):
    from quarry.functions import scalar as S
    df = spark.createDataFrame([(14.0,), (19.0,), (100.0,), (101.0,), (1985.0,), (2014.0,), (None,)],
                               "age double")
    got = [tuple(r) for r in df.select(S.repair_age("age").alias("a")).select(
        "a", S.age_group("a")).collect()]
    assert got == [(None, None), (19.0, "15-19"), (100.0, "100+"), (None, None), (30.0, "30-34"),
                   (None, None), (None, None)]


def test_category_counts_sum_to_field_counts(spark, sf001):
    cats = B.session_category_counts(spark, sf001).groupBy("user_id", "field").agg(F.sum("n").alias("s"))
    counts = B.session_field_counts(spark, sf001)
    joined = cats.join(counts, "user_id")
    bad = joined.where(F.expr("""s != CASE field WHEN 'action' THEN action_count
        WHEN 'action_type' THEN action_type_count WHEN 'action_detail' THEN action_detail_count
        ELSE device_type_count END"""))
    assert bad.count() == 0


def test_weights_sum(spark, sf001):
    w = B.booking_class_weights(spark, sf001)
    n = w.count()
    k = w.select("country_destination").distinct().count()
    per = w.groupBy("country_destination").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r["s"] - n / k) < 1e-6 for r in per)


def test_session_stream_restart_matches_batch_stats(spark, odd):
    work = tempfile.mkdtemp(prefix="quarry-sessions-")
    data = os.path.join(work, "in")
    os.makedirs(data)
    rows = spark.read.parquet(f"{odd}/web_sessions.parquet").toPandas().sample(frac=1.0, random_state=5)
    chunks = np.array_split(rows, 5)
    for i, ch in enumerate(chunks[:2]):
        pq.write_table(pa.Table.from_pandas(ch, preserve_index=False), os.path.join(data, f"p{i}.parquet"))
    state = os.path.join(work, "state")
    B.session_stats_stream(spark, data, files_per_batch=1, folder=state)
    for i, ch in enumerate(chunks[2:], start=2):
        pq.write_table(pa.Table.from_pandas(ch, preserve_index=False), os.path.join(data, f"p{i}.parquet"))
    out = B.session_stats_stream(spark, data, files_per_batch=1, folder=state)
    sql = ("SELECT user_id, count(*) AS rows, " + B._SECS_STATS_SQL
           + " FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id")
    assert_matches(out, sql, odd, ["user_id"], rtol=1e-9)


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    got = {r["user_id"]: r for r in B.session_quantiles_approx(spark, sf001).collect()}
    pdf = spark.read.parquet(f"{sf001}/web_sessions.parquet").toPandas()
    pdf = pdf[pdf.user_id.notna()]
    assert set(got) == set(pdf.user_id.unique())
    for uid, g in pdf.groupby("user_id"):
        v = np.sort(g.secs_elapsed.dropna().to_numpy())
        r = got[uid]
        assert r["n"] == len(v)
        if len(v) == 0:
            assert r["q50"] is None and r["q90"] is None
            continue
        for p, q in ((0.5, r["q50"]), (0.9, r["q90"])):
            exact = math.ceil(p * len(v))
            ranks = np.nonzero(v == q)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - exact)) <= 0.01 * len(v) + 1


def test_table_profile_counts(spark, odd):
    prof = B.table_profile(spark, odd).collect()
    con = duck(odd)
    for r in prof:
        rows, nn = con.execute(f'SELECT count(*), count("{r["column"]}") FROM {r["table"]}').fetchone()
        assert (r["rows"], r["non_null"], r["missing"]) == (rows, nn, nn < rows), r
