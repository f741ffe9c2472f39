"""Track jobs against reference SQL (brute force for nearest tracks), the
text input path and the laws of the results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.plans import tracks as T
from tests.oracle import assert_matches, rows

CASES = [
    (T.track_points_parse, T.TRACK_POINTS_PARSE_SQL, ["track", "elapsed"]),
    (T.track_summary, T.TRACK_SUMMARY_SQL, ["track"]),
    (T.track_similarity, T.TRACK_SIMILARITY_SQL, ["track", "rank"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, key, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, root), sql, root, key, rtol=1e-9, atol=1e-9)


def test_text_input_gives_the_same_rows(spark, odd):
    src = spark.read.parquet(f"{odd}/track_points.parquet")
    path = os.path.join(tempfile.mkdtemp(prefix="quarry-tracks-"), "points")
    src.write.option("header", True).option("sep", ";").csv(path)
    a = T.parse_points(src).orderBy("track", "elapsed")
    b = T.parse_points(T.read_point_text(spark, path)).orderBy("track", "elapsed")
    assert rows(a.toArrow(), a.columns) == rows(b.toArrow(), b.columns)


def test_quarantine_and_midnight(spark):
    # made-up points: one track across midnight, one unreadable time
    pts = spark.createDataFrame(
        [(1, "23:59:58", 0, 0), (1, "23:59:59", 3, 4), (1, "00:00:01", 6, 8), (1, "00:00:01", 6, 8),
         (2, "12:00:00", 1, 1), (2, "24:00:00", 2, 2), (2, "7:00:00", 2, 2), (3, None, 0, 0)],
        T.TEXT_SCHEMA)
    parsed = {(r.track, r.elapsed): r for r in T.parse_points(pts).collect()}
    assert sorted(parsed) == [(1, 0), (1, 1), (1, 3), (2, 0)]
    assert parsed[(1, 3)].seconds == 1
    bad = T.unreadable_points(pts).collect()
    assert sorted(r.time or "" for r in bad) == ["", "24:00:00", "7:00:00"]
    s = {r.track: r for r in T.summarize(T.parse_points(pts)).collect()}
    assert s[1].path_length == pytest.approx(10.0) and s[1].displacement == pytest.approx(10.0)
    assert s[2].path_length == 0 and s[2].mean_speed is None


def test_neighbours_are_symmetric_and_exclude_self(spark, sf001):
    nb = T.track_similarity(spark, sf001)
    assert nb.where(F.col("track") == F.col("other_track")).count() == 0
    assert nb.where(F.col("mean_nearest") > F.col("hausdorff") + 1e-12).count() == 0
    d = {(r.track, r.other_track): r.hausdorff for r in nb.collect()}
    for (a, b), h in d.items():
        if (b, a) in d:
            assert d[(b, a)] == h


def test_search_begins_at_the_distance_that_the_density_asks_for(spark, monkeypatch):
    # made-up tracks of three points, scattered evenly over a square
    pts = spark.range(3000).selectExpr("id AS track", "explode(array(0, 1, 2)) AS i", "xxhash64(id, 1) AS a", "xxhash64(id, 2) AS b").selectExpr(
        "track", "'12:00:00' AS time", "int(pmod(a, 1000) + i * pmod(a, 97)) AS x", "int(pmod(b, 1000) + i * pmod(b, 89)) AS y")
    compared, candidates = [], T._candidates

    def counted(*args):
        compared.append(candidates(*args).count())
        return candidates(*args)

    monkeypatch.setattr(T, "_candidates", counted)
    assert T.nearest_tracks(pts).count() == 9000
    assert len(compared) <= 3 and sum(compared) <= 20 * 3000
