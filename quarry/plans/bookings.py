"""New-user bookings: signup cleaning, session aggregates, destination lookups.

Every job takes a SparkSession and the folder holding the Parquet tables
(``signups``, ``web_sessions``, ``destinations``, ``age_gender_bkts``) and
returns a DataFrame. Session aggregates shuffle once by user with map-side
partial aggregation, so the busy account that holds a large share of the
session rows is combined inside each task before the shuffle. Destination
tables are dimensions (one row per country); joins against them are left to
adaptive execution, which broadcasts them after measuring their real size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import scalar as S
from quarry.operators import profile
from quarry.sources.tables import read_table, csv_sink, shared_folder, table_path
from quarry.streaming.upsert import PART, run_upsert_stream, table_stream

SESSION_FIELDS = ["action", "action_type", "action_detail", "device_type"]
COUNTED_FIELDS = ["action", "action_type", "action_detail", "device_type", "secs_elapsed"]
# Action types reported as columns of the activity profile, in output order.
PROFILE_ACTION_TYPES = ["view", "click", "data", "submit", "booking_request", "message_post",
                        "-unknown-"]
# Category columns whose destination counts and attribute medians are learned.
CATEGORY_COLUMNS = ["language", "first_browser", "first_device_type", "signup_app",
                    "first_affiliate_tracked", "affiliate_channel"]
COMBINED_KEYS = [("language_age_group", ["language", "age_group"]),
                 ("browser_device_app", ["first_browser", "first_device_type", "signup_app"]),
                 ("tracked_channel", ["first_affiliate_tracked", "affiliate_channel"])]
AGE_LOOKUP_COLUMNS = ["first_browser", "language", "affiliate_provider"]
DESTINATION_ATTRIBUTES = ["population_in_thousands", "language_levenshtein_distance",
                          "destination_km2", "distance_km", "lng_destination", "lat_destination"]
VALUE_COUNT_COLUMNS = ["gender", "signup_method", "signup_flow", "language", "affiliate_channel",
                       "affiliate_provider", "first_affiliate_tracked", "signup_app",
                       "first_device_type", "first_browser", "country_destination"]


# ---------------------------------------------------------------- operators

def clean_signups(signups: DataFrame) -> DataFrame:
    """Adds the cleaned columns; the raw row is kept otherwise."""
    return (signups
            .withColumn("gender", S.lower_text("gender"))
            .withColumn("language", S.recode_language("language"))
            .withColumn("first_active", S.parse_compact_time("timestamp_first_active"))
            .withColumn("age", S.repair_age("age"))
            .withColumn("age_group", S.age_group("age")))


def training_accounts(signups: DataFrame) -> DataFrame:
    return signups.where(F.col("country_destination").isNotNull())


def scoring_accounts(signups: DataFrame) -> DataFrame:
    return signups.where(F.col("country_destination").isNull())


def secs_stats_columns(prefix: str = "secs_elapsed") -> list:
    """min, max, mean, exact median and sample std of secs_elapsed; undefined
    results are 0. Spark's exact percentile keeps a value -> count map per
    group and merges partial maps, so repeated values cost one entry."""
    v = F.col("secs_elapsed")
    return [F.coalesce(F.min(v), F.lit(0.0)).alias(f"{prefix}_min"),
            F.coalesce(F.max(v), F.lit(0.0)).alias(f"{prefix}_max"),
            F.coalesce(F.avg(v), F.lit(0.0)).alias(f"{prefix}_mean"),
            F.coalesce(F.median(v), F.lit(0.0)).alias(f"{prefix}_median"),
            F.coalesce(F.stddev_samp(v), F.lit(0.0)).alias(f"{prefix}_std")]


def session_stats(sessions: DataFrame) -> DataFrame:
    return (sessions.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(*secs_stats_columns()))


def non_null_counts(sessions: DataFrame, cols: list[str] = COUNTED_FIELDS) -> DataFrame:
    return (sessions.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(*[F.count(c).alias(f"{c}_count") for c in cols]))


def category_counts(sessions: DataFrame, fields: list[str] = SESSION_FIELDS) -> DataFrame:
    """Long (user, field, value, n) counts; the wide zero-filled matrix is a
    pivot of this. The long form keeps the shuffle proportional to the
    distinct triples instead of users x all values."""
    stacked = (sessions.where(F.col("user_id").isNotNull())
               .select("user_id", F.explode(F.array(*[
                   F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
                   .alias("s"))
               .select("user_id", "s.field", "s.value")
               .where(F.col("value").isNotNull()))
    return stacked.groupBy("user_id", "field", "value").agg(F.count(F.lit(1)).alias("n"))


def per_account(df: DataFrame) -> DataFrame:
    """``df``, to be joined by sorting. A few columns of many accounts are so
    small as Parquet that they would be taken for a small table and gathered in
    the driver to be broadcast."""
    return df.hint("merge")


def activity_profile(signups: DataFrame, sessions: DataFrame) -> DataFrame:
    """Signups with per-user session aggregates; no sessions means NULL."""
    at = F.col("action_type")
    names = {t: ("action_type_unknown" if t == "-unknown-" else f"action_type_{t}")
             for t in PROFILE_ACTION_TYPES}
    per_user = (sessions.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("sessions"), *secs_stats_columns(),
                     *[F.count_if(at == t).alias(names[t]) for t in PROFILE_ACTION_TYPES]))
    out = signups.select("id").join(per_account(per_user), signups["id"] == per_user["user_id"], "left")
    return out.select("id", "sessions", "secs_elapsed_min", "secs_elapsed_max", "secs_elapsed_mean",
                      "secs_elapsed_median", "secs_elapsed_std",
                      *[names[t] for t in PROFILE_ACTION_TYPES])


def destination_counts(train: DataFrame, columns: list[str]) -> DataFrame:
    stacked = (train.select("country_destination", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("s"))
        .select("s.column", "s.value", "country_destination")
        .where(F.col("value").isNotNull()))
    return stacked.groupBy("column", "value", "country_destination").agg(
        F.count(F.lit(1)).alias("n"))


def combination_counts(train: DataFrame, keys=COMBINED_KEYS) -> DataFrame:
    items = []
    for name, cols in keys:
        parts = [F.col(c).cast("string") for c in cols] + [F.lit(None).cast("string")] * (3 - len(cols))
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        items.append(F.struct(F.lit(name).alias("key_name"), parts[0].alias("value1"),
                              parts[1].alias("value2"), parts[2].alias("value3"),
                              complete.alias("ok")))
    stacked = (train.select("country_destination", F.explode(F.array(*items)).alias("s"))
               .where("s.ok").select("s.key_name", "s.value1", "s.value2", "s.value3",
                                     "country_destination"))
    return stacked.groupBy("key_name", "value1", "value2", "value3", "country_destination").agg(
        F.count(F.lit(1)).alias("n"))


def median_lookup(train: DataFrame, columns: list[str], value: str) -> DataFrame:
    stacked = (train.select(F.col(value).alias("__v"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("s"))
        .select("s.column", "s.value", "__v").where(F.col("value").isNotNull()))
    return stacked.groupBy("column", "value").agg(F.count("__v").alias("n"),
                                                   F.median("__v").alias(f"median_{value}"))


def destination_population(destinations: DataFrame, buckets: DataFrame) -> DataFrame:
    pop = buckets.groupBy("country_destination").agg(
        F.sum("population_in_thousands").alias("population_in_thousands"))
    return destinations.join(pop, "country_destination", "left")


def population_join(train: DataFrame, destinations: DataFrame, buckets: DataFrame) -> DataFrame:
    dims = destination_population(destinations, buckets).where(
        F.col("population_in_thousands").isNotNull())
    return train.join(F.broadcast(dims), "country_destination", "inner")  # one row per destination


def attribute_medians(joined: DataFrame, columns: list[str] = CATEGORY_COLUMNS,
                      attributes: list[str] = DESTINATION_ATTRIBUTES) -> DataFrame:
    """Median of each attribute per (column, value, destination): one grouped
    aggregation with all six medians, then unpivoted."""
    stacked = (joined.select(*attributes, "country_destination", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("s"))
        .select("s.column", "s.value", "country_destination", *attributes)
        .where(F.col("value").isNotNull()))
    med = stacked.groupBy("column", "value", "country_destination").agg(
        *[F.median(a).alias(a) for a in attributes])
    return (med.select("column", "value", "country_destination", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("median")) for a in attributes]))
        .alias("m")).select("column", "value", "country_destination", "m.attribute", "m.median"))


def class_weights(train: DataFrame, label: str = "country_destination") -> DataFrame:
    """Balanced weights n / (K * n_c); the per-class table has K rows."""
    per_class = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    everything = Window.partitionBy()  # over the K-row class table only
    per_class = per_class.select(label, "n_c", F.sum("n_c").over(everything).alias("n"),
                                 F.count(F.lit(1)).over(everything).alias("k"))
    w = per_class.select(label, (F.col("n") / (F.col("k") * F.col("n_c"))).alias("weight"))
    return train.join(F.broadcast(w), label)


def popularity_ranking(train: DataFrame, label: str = "country_destination") -> DataFrame:
    """Destinations by training frequency, most first, ties by code."""
    per_class = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    order = Window.orderBy(F.col("n_c").desc(), F.col(label))  # K rows
    return per_class.withColumn("rank", F.row_number().over(order))


def ndcg_gain(rank_col, k: int = 5):
    r = F.col(rank_col) if isinstance(rank_col, str) else rank_col
    return F.when(r <= k, F.lit(1.0) / F.log2(r + 1)).otherwise(F.lit(0.0))


# --------------------------------------------------------------------- jobs

def signup_cleaning(spark: SparkSession, root: str) -> DataFrame:
    s = clean_signups(read_table(spark, root, "signups"))
    return s.select("id", "gender", "language", "first_active", "date_account_created",
                    "date_first_booking", "age", "age_group")


def signup_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    s = read_table(spark, root, "signups")
    return s.select("id", *S.calendar_parts("date_account_created", "account_created"),
                    *S.calendar_parts(S.parse_compact_time("timestamp_first_active"), "first_active"),
                    *S.calendar_parts("date_first_booking", "first_booking"),
                    S.device_group("first_device_type").alias("global_device"))


def session_secs_stats(spark: SparkSession, root: str) -> DataFrame:
    return session_stats(read_table(spark, root, "web_sessions"))


SESSIONS_SCHEMA = ("user_id string, action string, action_type string, action_detail string, "
                   "device_type string, secs_elapsed double")
USER_BUCKETS = 64


def session_stats_stream(spark: SparkSession, path: str, files_per_batch: int | None = None,
                         folder: str | None = None) -> DataFrame:
    """Stream session rows from ``path`` and keep per-user row counts and
    secs_elapsed statistics current. Users are hashed into buckets; a batch
    stores its rows under its own id (a replay after a restart overwrites
    them, so nothing is counted twice) and rewrites only the result buckets
    of users it touched. Every repeated row counts."""
    stream = table_stream(spark, path, SESSIONS_SCHEMA, files_per_batch).where(
        F.col("user_id").isNotNull())

    def recompute(history: DataFrame) -> DataFrame:
        return history.groupBy("user_id", PART).agg(F.count(F.lit(1)).alias("rows"),
                                                     *secs_stats_columns())

    bucket = F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("int")
    result = run_upsert_stream(spark, stream, bucket, recompute, "session-stats", folder)
    return spark.read.parquet(result).select(
        "user_id", "rows", "secs_elapsed_min", "secs_elapsed_max", "secs_elapsed_mean",
        "secs_elapsed_median", "secs_elapsed_std")


def session_stats_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return session_stats_stream(spark, table_path(root, "web_sessions"))


def approx_quantiles(sessions: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per user: exact count of secs_elapsed values and approximate median
    and 90th percentile from a mergeable sketch (rank error at most
    n / accuracy), for users too large for exact quantiles."""
    q = F.percentile_approx("secs_elapsed", [0.5, 0.9], accuracy)
    return (sessions.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count("secs_elapsed").alias("n"), q.alias("q"))
            .select("user_id", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90")))


def session_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return approx_quantiles(read_table(spark, root, "web_sessions"))


DOMAIN_TABLES = ["signups", "web_sessions", "destinations", "age_gender_bkts", "sensor_windows",
                 "gas_prices", "capped_contracts", "flex_contracts", "curve_points", "futures_ticks",
                 "listings", "track_points"]


def table_profiles(spark: SparkSession, root: str, tables: list[str] = DOMAIN_TABLES) -> DataFrame:
    """Row count and per-column type, non-NULL count and missing flag for
    every table; one aggregation pass per table."""
    return reduce(DataFrame.unionByName,
                  [profile.table_profile(read_table(spark, root, t), t) for t in tables])


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return table_profiles(spark, root)


def session_field_counts(spark: SparkSession, root: str) -> DataFrame:
    return non_null_counts(read_table(spark, root, "web_sessions"))


def session_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return category_counts(read_table(spark, root, "web_sessions"))


def user_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    return activity_profile(read_table(spark, root, "signups"),
                            read_table(spark, root, "web_sessions"))


def destination_counts_by_value(spark: SparkSession, root: str) -> DataFrame:
    train = training_accounts(read_table(spark, root, "signups")).withColumn(
        "language", S.recode_language("language"))
    return destination_counts(train, CATEGORY_COLUMNS)


def destination_counts_by_combination(spark: SparkSession, root: str) -> DataFrame:
    train = training_accounts(clean_signups(read_table(spark, root, "signups")))
    return combination_counts(train)


def age_median_lookup(spark: SparkSession, root: str) -> DataFrame:
    train = training_accounts(clean_signups(read_table(spark, root, "signups")))
    return median_lookup(train, AGE_LOOKUP_COLUMNS, "age")


def _population_rows(spark: SparkSession, root: str) -> DataFrame:
    train = training_accounts(read_table(spark, root, "signups")).withColumn(
        "language", S.recode_language("language"))
    return population_join(train, read_table(spark, root, "destinations"),
                           read_table(spark, root, "age_gender_bkts"))


def destination_population_join(spark: SparkSession, root: str) -> DataFrame:
    return _population_rows(spark, root).select(
        "id", "country_destination", "lat_destination", "lng_destination", "distance_km",
        "destination_km2", "language_levenshtein_distance", "population_in_thousands")


def destination_attribute_medians(spark: SparkSession, root: str) -> DataFrame:
    return attribute_medians(_population_rows(spark, root))


def booking_class_weights(spark: SparkSession, root: str) -> DataFrame:
    train = training_accounts(read_table(spark, root, "signups")).select("id", "country_destination")
    return class_weights(train).select("id", "country_destination", "weight")


def booking_popularity_ndcg(spark: SparkSession, root: str) -> DataFrame:
    train = training_accounts(read_table(spark, root, "signups")).select("country_destination")
    ranking = popularity_ranking(train)
    scored = train.join(F.broadcast(ranking), "country_destination")  # K-row ranking
    top = F.array_sort(F.collect_set(F.when(F.col("rank") <= 5,
                                            F.struct("rank", "country_destination"))))
    return scored.agg(F.count(F.lit(1)).alias("accounts"),
                      F.avg(ndcg_gain("rank")).alias("ndcg_at_5"),
                      F.transform(top, lambda s: s["country_destination"]).alias("top5"))


def signup_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.value_counts(read_table(spark, root, "signups"), VALUE_COUNT_COLUMNS)


def top5_popular_predictions(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Stand-in ranking: every scoring account gets the k most frequent
    training destinations. The k codes are the only values brought to the
    driver; they become a literal array exploded per account."""
    signups = read_table(spark, root, "signups")
    ranking = popularity_ranking(training_accounts(signups).select("country_destination"))
    top = [r["country_destination"] for r in
           ranking.where(F.col("rank") <= k).orderBy("rank").collect()]
    codes = F.array(*[F.lit(c) for c in top]) if top else F.array().cast("array<string>")
    return (scoring_accounts(signups)
            .select("id", F.posexplode(codes).alias("pos", "country"))
            .select("id", (F.col("pos") + 1).cast("int").alias("rank"), "country"))


def write_ranked_csv(predictions: DataFrame, path: str) -> str:
    """Five lines per account in rank order, header id,country, UTF-8.

    All lines of an account go to one file, sorted by rank, so the line
    order inside the file carries the rank."""
    out = (predictions.repartition("id").sortWithinPartitions("id", "rank")
           .select("id", "country"))
    return csv_sink(out, path)


def read_ranked_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the ranked file back; rank = line position within the account.

    The position is taken from the file, the split offset and the row order
    inside the split, which is the line order of the file."""
    df = (spark.read.option("header", True).option("encoding", "UTF-8")
          .schema("id string, country string").csv(path)
          .select("id", "country", F.col("_metadata.file_path").alias("__f"),
                  F.col("_metadata.file_block_start").alias("__b"),
                  F.monotonically_increasing_id().alias("__m")))
    w = Window.partitionBy("id").orderBy("__f", "__b", "__m")
    return df.select("id", F.row_number().over(w).cast("int").alias("rank"), "country")


def booking_top5_export(spark: SparkSession, root: str) -> DataFrame:
    path = shared_folder(spark, "top5-export")
    write_ranked_csv(top5_popular_predictions(spark, root), path)
    return read_ranked_csv(spark, path)


# ------------------------------------------------------ reference SQL (DuckDB)

_AGE_SQL = "CASE WHEN age > 1900 THEN 2015 - age ELSE age END"
_REPAIRED_AGE_SQL = f"CASE WHEN ({_AGE_SQL}) < 15 OR ({_AGE_SQL}) > 100 THEN NULL ELSE ({_AGE_SQL}) END"
_AGE_GROUP_SQL = """CASE WHEN a IS NULL THEN NULL WHEN a >= 100 THEN '100+'
  ELSE CAST(CAST(floor(a / 5) * 5 AS INTEGER) AS VARCHAR) || '-' ||
       CAST(CAST(floor(a / 5) * 5 AS INTEGER) + 4 AS VARCHAR) END"""

SIGNUP_CLEANING_SQL = f"""
WITH s AS (SELECT *, {_REPAIRED_AGE_SQL} AS a FROM signups)
SELECT id, lower(gender) AS gender,
       CASE WHEN language = 'ca' THEN 'en' ELSE language END AS language,
       try_strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S') AS first_active,
       date_account_created, date_first_booking, a AS age, {_AGE_GROUP_SQL} AS age_group
FROM s
"""

SIGNUP_CALENDAR_FEATURES_SQL = """
WITH s AS (SELECT *, CAST(try_strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S') AS DATE) AS fa
           FROM signups)
SELECT id,
  CAST(year(date_account_created) AS INTEGER) AS year_account_created,
  CAST(month(date_account_created) AS INTEGER) AS month_account_created,
  CAST(day(date_account_created) AS INTEGER) AS day_account_created,
  CAST(isodow(date_account_created) - 1 AS INTEGER) AS weekday_account_created,
  CAST(year(fa) AS INTEGER) AS year_first_active, CAST(month(fa) AS INTEGER) AS month_first_active,
  CAST(day(fa) AS INTEGER) AS day_first_active, CAST(isodow(fa) - 1 AS INTEGER) AS weekday_first_active,
  CAST(year(date_first_booking) AS INTEGER) AS year_first_booking,
  CAST(month(date_first_booking) AS INTEGER) AS month_first_booking,
  CAST(day(date_first_booking) AS INTEGER) AS day_first_booking,
  CAST(isodow(date_first_booking) - 1 AS INTEGER) AS weekday_first_booking,
  CASE WHEN first_device_type IN ('Mac Desktop', 'Windows Desktop', 'Desktop (Other)') THEN 'pc'
       WHEN first_device_type IN ('iPhone', 'Android Tablet', 'iPad', 'Android Phone', 'SmartPhone (Other)') THEN 'mobile'
       WHEN first_device_type = 'Other/Unknown' THEN 'other' END AS global_device
FROM s
"""

_SECS_STATS_SQL = """coalesce(min(secs_elapsed), 0) AS secs_elapsed_min,
  coalesce(max(secs_elapsed), 0) AS secs_elapsed_max,
  coalesce(avg(secs_elapsed), 0) AS secs_elapsed_mean,
  coalesce(median(secs_elapsed), 0) AS secs_elapsed_median,
  coalesce(stddev_samp(secs_elapsed), 0) AS secs_elapsed_std"""

SESSION_SECS_STATS_SQL = f"""
SELECT user_id, {_SECS_STATS_SQL}
FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id
"""

SESSION_FIELD_COUNTS_SQL = """
SELECT user_id, count(action) AS action_count, count(action_type) AS action_type_count,
       count(action_detail) AS action_detail_count, count(device_type) AS device_type_count,
       count(secs_elapsed) AS secs_elapsed_count
FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id
"""

SESSION_CATEGORY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT user_id, '{f}' AS field, {f} AS value, count(*) AS n FROM web_sessions "
    f"WHERE user_id IS NOT NULL AND {f} IS NOT NULL GROUP BY user_id, {f}" for f in SESSION_FIELDS)

USER_ACTIVITY_PROFILE_SQL = f"""
WITH u AS (
  SELECT user_id, count(*) AS sessions, {_SECS_STATS_SQL},
    count(*) FILTER (WHERE action_type = 'view') AS action_type_view,
    count(*) FILTER (WHERE action_type = 'click') AS action_type_click,
    count(*) FILTER (WHERE action_type = 'data') AS action_type_data,
    count(*) FILTER (WHERE action_type = 'submit') AS action_type_submit,
    count(*) FILTER (WHERE action_type = 'booking_request') AS action_type_booking_request,
    count(*) FILTER (WHERE action_type = 'message_post') AS action_type_message_post,
    count(*) FILTER (WHERE action_type = '-unknown-') AS action_type_unknown
  FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT s.id, u.sessions, u.secs_elapsed_min, u.secs_elapsed_max, u.secs_elapsed_mean,
       u.secs_elapsed_median, u.secs_elapsed_std, u.action_type_view, u.action_type_click,
       u.action_type_data, u.action_type_submit, u.action_type_booking_request,
       u.action_type_message_post, u.action_type_unknown
FROM signups s LEFT JOIN u ON s.id = u.user_id
"""

_TRAIN_SQL = f"""SELECT *, CASE WHEN language = 'ca' THEN 'en' ELSE language END AS lang,
  {_REPAIRED_AGE_SQL} AS a FROM signups WHERE country_destination IS NOT NULL"""

DESTINATION_COUNTS_BY_VALUE_SQL = f"WITH t AS ({_TRAIN_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({'lang' if c == 'language' else c} AS VARCHAR) AS value, "
    f"country_destination, count(*) AS n FROM t WHERE {'lang' if c == 'language' else c} IS NOT NULL "
    f"GROUP BY 2, 3" for c in CATEGORY_COLUMNS)

DESTINATION_COUNTS_BY_COMBINATION_SQL = f"""
WITH t AS (SELECT *, {_AGE_GROUP_SQL} AS age_group FROM ({_TRAIN_SQL}))
SELECT 'language_age_group' AS key_name, lang AS value1, age_group AS value2,
       CAST(NULL AS VARCHAR) AS value3, country_destination, count(*) AS n
FROM t WHERE lang IS NOT NULL AND age_group IS NOT NULL GROUP BY 2, 3, 4, 5
UNION ALL
SELECT 'browser_device_app', first_browser, first_device_type, signup_app, country_destination, count(*)
FROM t WHERE first_browser IS NOT NULL AND first_device_type IS NOT NULL AND signup_app IS NOT NULL
GROUP BY 2, 3, 4, 5
UNION ALL
SELECT 'tracked_channel', first_affiliate_tracked, affiliate_channel, CAST(NULL AS VARCHAR),
       country_destination, count(*)
FROM t WHERE first_affiliate_tracked IS NOT NULL AND affiliate_channel IS NOT NULL GROUP BY 2, 3, 4, 5
"""

AGE_MEDIAN_LOOKUP_SQL = f"WITH t AS ({_TRAIN_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {'lang' if c == 'language' else c} AS value, count(a) AS n, "
    f"median(a) AS median_age FROM t WHERE {'lang' if c == 'language' else c} IS NOT NULL GROUP BY 2"
    for c in AGE_LOOKUP_COLUMNS)

_POPULATION_ROWS_SQL = f"""
WITH t AS ({_TRAIN_SQL}),
pop AS (SELECT country_destination, sum(population_in_thousands) AS population_in_thousands
        FROM age_gender_bkts GROUP BY 1),
d AS (SELECT d.*, pop.population_in_thousands FROM destinations d
      LEFT JOIN pop ON d.country_destination = pop.country_destination)
SELECT t.*, d.lat_destination, d.lng_destination, d.distance_km, d.destination_km2,
       d.language_levenshtein_distance, d.population_in_thousands
FROM t JOIN d ON t.country_destination = d.country_destination
WHERE d.population_in_thousands IS NOT NULL
"""

DESTINATION_POPULATION_JOIN_SQL = f"""
SELECT id, country_destination, lat_destination, lng_destination, distance_km, destination_km2,
       language_levenshtein_distance, population_in_thousands FROM ({_POPULATION_ROWS_SQL})
"""

DESTINATION_ATTRIBUTE_MEDIANS_SQL = f"WITH j AS ({_POPULATION_ROWS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {'lang' if c == 'language' else c} AS value, country_destination, "
    f"'{a}' AS attribute, median({a}) AS median FROM j "
    f"WHERE {'lang' if c == 'language' else c} IS NOT NULL GROUP BY 2, 3"
    for c in CATEGORY_COLUMNS for a in DESTINATION_ATTRIBUTES)

BOOKING_CLASS_WEIGHTS_SQL = """
WITH t AS (SELECT id, country_destination FROM signups WHERE country_destination IS NOT NULL),
c AS (SELECT country_destination, count(*) AS n_c FROM t GROUP BY 1),
g AS (SELECT sum(n_c) AS n, count(*) AS k FROM c)
SELECT t.id, t.country_destination, g.n / (g.k * c.n_c) AS weight
FROM t JOIN c USING (country_destination), g
"""

_RANKING_SQL = """
c AS (SELECT country_destination, count(*) AS n_c FROM signups
      WHERE country_destination IS NOT NULL GROUP BY 1),
r AS (SELECT country_destination, row_number() OVER (ORDER BY n_c DESC, country_destination) AS rank FROM c)
"""

BOOKING_POPULARITY_NDCG_SQL = f"""
WITH {_RANKING_SQL}
SELECT (SELECT count(*) FROM signups WHERE country_destination IS NOT NULL) AS accounts,
       (SELECT avg(CASE WHEN r.rank <= 5 THEN 1.0 / log2(r.rank + 1) ELSE 0 END)
        FROM signups s JOIN r USING (country_destination)) AS ndcg_at_5,
       (SELECT list(country_destination ORDER BY rank) FROM r WHERE rank <= 5) AS top5
"""

SIGNUP_VALUE_COUNTS_SQL = "WITH total AS (SELECT count(*) AS t FROM signups) " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, count(*) AS n, "
    f"count(*) / (SELECT t FROM total) AS share, "
    f"(SELECT count(DISTINCT {c}) FROM signups) AS \"distinct\" FROM signups GROUP BY {c}"
    for c in VALUE_COUNT_COLUMNS)

BOOKING_TOP5_EXPORT_SQL = f"""
WITH {_RANKING_SQL}
SELECT s.id, CAST(r.rank AS INTEGER) AS rank, r.country_destination AS country
FROM signups s, r WHERE s.country_destination IS NULL AND r.rank <= 5
"""
