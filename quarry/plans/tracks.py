"""Moving-object tracks: time parsing across midnight, per-track summaries
and nearest tracks by Hausdorff distance.

Parsing and summaries are one shuffle by track (tracks are short, one
point per second). Nearest-track search never forms all pairs: how far a
point set reaches in any direction bounds the Hausdorff distance from below
(the outermost point of one set must travel at least the difference to
reach the other set). Candidates within r are found by an equi-join on a 4-D
grid over the corners of the bounding boxes and kept if they reach about as
far in 16 directions; distances are computed exactly for these only. A track
is settled once three candidates lie within r; unsettled tracks retry with a
larger r, but no larger than the third distance they have found. The first r
follows from how dense the tracks lie. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import csv_scan, materialize, read_table

HALF_DAY = 43_200
DAY = 86_400
TIME_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"
TEXT_SCHEMA = "track bigint, time string, x int, y int"
NEIGHBOURS = 3
CORNERS = ["x0", "y0", "x1", "y1"]
#: Directions between the axes, for each of which a track has its reach ``d<i>``.
SLANTS = [i * np.pi / 8 for i in range(16) if i % 4]
REACHES = CORNERS + [f"d{i}" for i in range(len(SLANTS))]
#: Distances to try first, as shares of the whole extent, and tracks to try them on.
SHARES, TRIED = [2 ** (-i / 2) for i in range(28)], 100
PAIRS = "track bigint, other_track bigint, reach double, hausdorff double, mean_nearest double"


# ------------------------------------------------------------------ parsing

def clock_seconds(time_col) -> F.Column:
    """Seconds since midnight of HH:mm:ss text; NULL when unreadable."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    ok = t.rlike(TIME_PATTERN)
    secs = (F.regexp_extract(t, TIME_PATTERN, 1).cast("int") * 3600
            + F.regexp_extract(t, TIME_PATTERN, 2).cast("int") * 60
            + F.regexp_extract(t, TIME_PATTERN, 3).cast("int"))
    return F.when(ok, secs)


def parse_points(points: DataFrame) -> DataFrame:
    """Readable points with seconds and elapsed time; a track whose readable
    times span more than half a day passed midnight, so its early-clock
    points move to the next day."""
    p = points.dropDuplicates().withColumn("seconds", clock_seconds("time")).where(
        F.col("seconds").isNotNull())
    w = Window.partitionBy("track")
    span = F.max("seconds").over(w) - F.min("seconds").over(w)
    adjusted = F.when((span > HALF_DAY) & (F.col("seconds") < HALF_DAY),
                      F.col("seconds") + DAY).otherwise(F.col("seconds"))
    p = p.withColumn("adj", adjusted)
    return p.select("track", "time", "seconds", (F.col("adj") - F.min("adj").over(w)).cast("int").alias("elapsed"),
                    "x", "y")


def unreadable_points(points: DataFrame) -> DataFrame:
    """Rows whose time is not HH:mm:ss, with the reason."""
    reason = F.when(F.col("time").isNull(), F.lit("time is NULL")).otherwise(F.lit("time is not HH:mm:ss"))
    return points.dropDuplicates().where(clock_seconds("time").isNull()).withColumn("reason", reason)


def write_quarantine(points: DataFrame, path: str) -> str:
    unreadable_points(points).write.mode("errorifexists").parquet(path)
    return path


def read_point_text(spark: SparkSession, path: str) -> DataFrame:
    """Track points as ';'-separated text with header track;time;x;y."""
    return csv_scan(spark, path, schema=TEXT_SCHEMA, sep=";")


# ---------------------------------------------------------------- summaries

def summarize(parsed: DataFrame) -> DataFrame:
    """Points, duration, path length, displacement and mean speed per track."""
    w = Window.partitionBy("track").orderBy("elapsed")
    step = F.sqrt((F.col("x") - F.lag("x").over(w)) ** 2 + (F.col("y") - F.lag("y").over(w)) ** 2)
    s = parsed.withColumn("step", step)
    first = F.min_by(F.struct("x", "y"), "elapsed")
    last = F.max_by(F.struct("x", "y"), "elapsed")
    g = s.groupBy("track").agg(
        F.count(F.lit(1)).alias("points"),
        (F.max("elapsed") - F.min("elapsed")).cast("int").alias("duration"),
        F.coalesce(F.sum("step"), F.lit(0.0)).alias("path_length"),
        first.alias("a"), last.alias("b"))
    disp = F.sqrt((F.col("b.x") - F.col("a.x")).cast("double") ** 2 + (F.col("b.y") - F.col("a.y")).cast("double") ** 2)
    return g.select("track", "points", "duration", "path_length", disp.alias("displacement"),
                    F.when(F.col("duration") > 0, F.col("path_length") / F.col("duration")).alias("mean_speed"))


# --------------------------------------------------------------- similarity

def point_sets(points: DataFrame) -> DataFrame:
    """Each track's distinct points (bounded by one point per second), its
    bounding box and its reach in the directions between."""
    x, y = F.col("x").cast("double"), F.col("y").cast("double")
    sets = points.groupBy("track").agg(
        F.array_sort(F.collect_set(F.struct("x", "y"))).alias("pts"),
        F.min(x).alias("x0"), F.min(y).alias("y0"), F.max(x).alias("x1"), F.max(y).alias("y1"),
        *[F.max(x * float(np.cos(a)) + y * float(np.sin(a))).alias(f"d{i}") for i, a in enumerate(SLANTS)])
    return sets.select("track", F.col("pts.x").alias("xs"), F.col("pts.y").alias("ys"), *REACHES)


def _pair_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact Hausdorff and mean nearest-point distance for candidate pairs."""
    for batch in batches:
        found = np.empty((2, batch.num_rows))
        flat = [(np.asarray(c.offsets), np.asarray(c.values, "f8")) for c in batch.columns[3:]]
        for i in range(batch.num_rows):
            ax, ay, bx, by = (values[at[i]:at[i + 1]] for at, values in flat)
            d = (ax[:, None] - bx) ** 2 + (ay[:, None] - by) ** 2
            da, db = np.sqrt(d.min(axis=1)), np.sqrt(d.min(axis=0))
            found[:, i] = max(da.max(), db.max()), (da.mean() + db.mean()) / 2
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, found)],
                                         names=["track", "other_track", "reach", "hausdorff", "mean_nearest"])


def _bound() -> F.Column:
    """Least distance that two tracks can have; rounding never raises it."""
    return F.greatest(*[F.abs(F.col(c) - F.col(f"o_{c}")) for c in REACHES]) * (1 - 1e-9)


def _others(sets: DataFrame, *columns: str) -> DataFrame:
    return sets.select(*[F.col(c).alias(f"o_{c}") for c in ("track", *columns, *REACHES)])


def _candidates(queries: DataFrame, sets: DataFrame, r: float) -> DataFrame:
    """Pairs of a query track and another that may be within the query's
    ``reach`` (r at most), by an equi-join on cells as wide as 2 r: a query
    looks into two cells at most along each axis."""
    others = _others(sets, "xs", "ys").select("*", *[F.floor(F.col(f"o_{c}") / (2 * r)).alias(f"cell_{c}") for c in CORNERS])
    for c in CORNERS:
        low, high = (F.floor((F.col(c) + side * F.col("reach")) / (2 * r)) for side in (-1, 1))
        queries = queries.select("*", F.explode(F.sequence(low, high)).alias(f"cell_{c}"))
    pairs = queries.join(others, [f"cell_{c}" for c in CORNERS])
    return pairs.where((F.col("track") != F.col("o_track")) & (_bound() <= F.col("reach"))).select(
        "track", F.col("o_track").alias("other_track"), "reach", "xs", "ys", "o_xs", "o_ys")


def _first_reach(sets: DataFrame, extent: float, k: int) -> float:
    """A distance within which a track has about 2 k others, judged by a few
    tracks. It decides how many rounds the search takes, not what it finds."""
    few = sets.select("track", *REACHES).orderBy(F.xxhash64("track")).limit(TRIED)
    pairs = F.broadcast(few).crossJoin(_others(sets)).where("track != o_track").select(_bound().alias("bound"))
    near = pairs.agg(*[F.count_if(F.col("bound") <= extent * s) for s in SHARES])
    wide = [s for s, n in zip(SHARES, near.first()) if n >= 2 * k * TRIED]
    return extent * min(wide, default=2.0)


def nearest_tracks(points: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each track, the k other tracks of smallest Hausdorff distance
    (ties to the smaller id), exactly, without forming all pairs."""
    sets = materialize(point_sets(points), "track-sets")
    lo, hi = sets.agg(F.least(F.min("x0"), F.min("y0")), F.greatest(F.max("x1"), F.max("y1"))).first()
    if lo is None:
        return points.sparkSession.createDataFrame([], "track bigint, rank int, other_track bigint, hausdorff double, "
                                                       "mean_nearest double")
    extent = max(float(hi - lo), 1.0)
    r = _first_reach(sets, extent, k)
    pending = sets.select("track", F.lit(float("inf")).alias("upto"))
    order, own = Window.partitionBy("track").orderBy("hausdorff", "other_track"), Window.partitionBy("track")
    settled = []
    while True:
        final = r >= 1.5 * extent  # no two tracks reach further apart
        queries = sets.join(pending, "track").withColumn("reach", F.least("upto", F.lit(r)))
        near = _candidates(queries, sets, r).mapInArrow(_pair_distances, PAIRS)
        ranked = near.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
        # the k-th distance found: whatever is nearer lies within it
        ranked = materialize(ranked.withColumn("upto", F.when(F.count("*").over(own) == k, F.max("hausdorff").over(own))), "near-tracks")
        done = F.lit(True) if final else F.col("upto") <= F.col("reach")
        settled.append(ranked.where(done))
        if final:
            break
        found = ranked.groupBy("track").agg(F.max("upto").alias("found"), F.max(F.coalesce(done, F.lit(False))).alias("done"))
        pending = materialize(pending.join(found, "track", "left").where("done IS NOT TRUE")
                              .select("track", F.least("upto", "found").alias("upto")), "pending-tracks")
        if pending.isEmpty():
            break
        r *= 1.5
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out.select("track", "rank", "other_track", "hausdorff", "mean_nearest")


# --------------------------------------------------------------------- jobs

def _points(spark, root):
    return read_table(spark, root, "track_points")


def track_points_parse(spark: SparkSession, root: str) -> DataFrame:
    return parse_points(_points(spark, root))


def track_summary(spark: SparkSession, root: str) -> DataFrame:
    return summarize(parse_points(_points(spark, root)))


def track_similarity(spark: SparkSession, root: str) -> DataFrame:
    return nearest_tracks(_points(spark, root))


# ------------------------------------------------------ reference SQL (DuckDB)

_PARSE_SQL = r"""
d AS (SELECT DISTINCT * FROM track_points),
s AS (SELECT *, CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])')
        THEN CAST(substr(time, 1, 2) AS INTEGER) * 3600 + CAST(substr(time, 4, 2) AS INTEGER) * 60
             + CAST(substr(time, 7, 2) AS INTEGER) END AS seconds FROM d),
r AS (SELECT * FROM s WHERE seconds IS NOT NULL),
a AS (SELECT *, CASE WHEN max(seconds) OVER (PARTITION BY track) - min(seconds) OVER (PARTITION BY track) > 43200
                      AND seconds < 43200 THEN seconds + 86400 ELSE seconds END AS adj FROM r),
p AS (SELECT track, time, seconds, CAST(adj - min(adj) OVER (PARTITION BY track) AS INTEGER) AS elapsed, x, y FROM a)
"""

TRACK_POINTS_PARSE_SQL = f"WITH {_PARSE_SQL} SELECT * FROM p"

TRACK_SUMMARY_SQL = f"""
WITH {_PARSE_SQL},
st AS (SELECT *, sqrt(power(x - lag(x) OVER w, 2) + power(y - lag(y) OVER w, 2)) AS step FROM p
       WINDOW w AS (PARTITION BY track ORDER BY elapsed)),
g AS (SELECT track, count(*) AS points, CAST(max(elapsed) - min(elapsed) AS INTEGER) AS duration,
        coalesce(sum(step), 0) AS path_length, arg_min(x, elapsed) AS ax, arg_min(y, elapsed) AS ay,
        arg_max(x, elapsed) AS bx, arg_max(y, elapsed) AS by_ FROM st GROUP BY track)
SELECT track, points, duration, path_length, sqrt(power(bx - ax, 2) + power(by_ - ay, 2)) AS displacement,
  CASE WHEN duration > 0 THEN path_length / duration END AS mean_speed FROM g
"""

TRACK_SIMILARITY_SQL = """
WITH pts AS (SELECT DISTINCT track, CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y FROM track_points),
tr AS (SELECT DISTINCT track FROM pts),
pairs AS (SELECT a.track AS ta, b.track AS tb FROM tr a, tr b WHERE a.track <> b.track),
dm AS (SELECT pairs.ta, pairs.tb, pa.x, pa.y,
         min(sqrt(power(pa.x - pb.x, 2) + power(pa.y - pb.y, 2))) AS d
       FROM pairs JOIN pts pa ON pa.track = pairs.ta JOIN pts pb ON pb.track = pairs.tb
       GROUP BY pairs.ta, pairs.tb, pa.x, pa.y),
dir AS (SELECT ta, tb, max(d) AS h, avg(d) AS m FROM dm GROUP BY ta, tb),
sym AS (SELECT x.ta AS track, x.tb AS other_track, greatest(x.h, y.h) AS hausdorff, (x.m + y.m) / 2 AS mean_nearest
        FROM dir x JOIN dir y ON x.ta = y.tb AND x.tb = y.ta),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY track ORDER BY hausdorff, other_track) AS INTEGER) AS rank FROM sym)
SELECT track, rank, other_track, hausdorff, mean_nearest FROM rk WHERE rank <= 3
"""
