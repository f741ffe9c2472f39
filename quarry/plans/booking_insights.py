"""What sets accounts apart before a model is fitted: how the accounts to be
scored differ from known ones, and which actions go along with a booking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.bookings import SIGNUP_CLEANING_SQL, clean_signups, training_accounts
from quarry.sources.tables import materialize, read_table

LABEL = "country_destination"
NO_BOOKING = "NDF"
COMPARED = ["gender", "language", "age_group", "signup_method", "signup_flow", "affiliate_channel", "affiliate_provider",
            "first_affiliate_tracked", "signup_app", "first_device_type", "first_browser", "has_sessions"]
#: A combination is common if one account in so many has it.
COMMON = 20
LARGEST_COMBINATION = 3


def population_shift(signups: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per feature the share of accounts without a destination whose value no
    known account has, and how far the shares of values lie apart (0 to 1).

    Values are counted before features are compared, so a value that most
    accounts have is combined inside each task. NULL is a value like any other.
    """
    active = sessions.select(F.col("user_id").alias("id")).where("id IS NOT NULL").distinct().withColumn("has_sessions", F.lit(True))
    accounts = clean_signups(signups).join(active, "id", "left").withColumn("has_sessions", F.col("has_sessions").isNotNull())
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in COMPARED]))
    known = F.col(LABEL).isNotNull()
    values = accounts.select(known.alias("known"), cells.alias("c")).groupBy("c.feature", "c.value").agg(
        F.count_if("known").alias("known"), F.count_if(~F.col("known")).alias("scored"))
    totals = values.groupBy("feature").agg(F.sum("known").alias("all_known"), F.sum("scored").alias("all_scored"))
    apart = F.abs(F.try_divide("known", "all_known") - F.try_divide("scored", "all_scored"))
    shifts = values.join(totals, "feature").groupBy("feature").agg(
        F.sum(F.when((F.col("known") == 0) & (F.col("all_known") > 0), F.col("scored")).otherwise(0)).alias("unseen"),
        F.max(F.when(F.col("all_known") > 0, F.col("all_scored"))).alias("all_scored"), (F.sum(apart) / 2).alias("shift"))
    names = signups.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in COMPARED])).alias("feature"))
    return names.join(shifts, "feature", "left").select("feature", F.try_divide("unseen", "all_scored").alias("unseen_share"), "shift")


def action_combinations(signups: DataFrame, sessions: DataFrame, common: int = COMMON) -> DataFrame:
    """Sets of up to three actions that at least one in ``common`` known
    accounts took, and how much more often than others these accounts booked.

    A set grows only from common smaller ones, and accounts with the same
    common actions are counted as one row, so the work follows the number of
    different action sets and not that of session rows.
    """
    known = training_accounts(signups).select("id", (F.col(LABEL) != NO_BOOKING).alias("booked"))
    taken = sessions.where("action IS NOT NULL").select(F.col("user_id").alias("id"), "action").distinct().join(known, "id")
    taken = materialize(taken, "account-actions")
    accounts, booked = taken.select("id", "booked").distinct().agg(F.count("*"), F.count_if("booked")).first()
    enough = F.col("accounts") * common >= accounts
    single = taken.groupBy("action").agg(F.count("*").alias("accounts")).where(enough).select("action")
    own = taken.join(single, "action").groupBy("id", "booked").agg(F.array_sort(F.collect_list("action")).alias("own"))
    own = materialize(own.groupBy("own").agg(F.count("*").alias("n"), F.count_if("booked").alias("b")), "action-sets")

    def longer(actions: Column, rest: Column) -> Column:
        """``actions`` with each of ``rest`` in turn, and what may follow then."""
        return F.transform(rest, lambda a, i: F.struct(F.concat(actions, F.array(a)).alias("actions"), F.slice(rest, i + 2, F.size(rest)).alias("rest")))

    grown = own.select("n", "b", F.explode(longer(F.array().cast("array<string>"), F.col("own"))).alias("c")).select("n", "b", "c.*")
    found = []
    for size in range(1, LARGEST_COMBINATION + 1):
        counted = grown.groupBy("actions").agg(F.sum("n").alias("accounts"), F.sum("b").alias("booked")).where(enough)
        found.append(materialize(counted, "common-actions"))
        if size < LARGEST_COMBINATION:
            grown = grown.join(found[-1].select("actions"), "actions").select("n", "b", F.explode(longer(F.col("actions"), F.col("rest"))).alias("c")).select("n", "b", "c.*")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    share = F.lit(booked / accounts if booked else None).cast("double")
    return result.withColumn("lift", F.col("booked") / F.col("accounts") / share)


def booking_population_shift(spark: SparkSession, root: str) -> DataFrame:
    """How far accounts to be scored differ from those a ranker learns from."""
    return population_shift(read_table(spark, root, "signups"), read_table(spark, root, "web_sessions"))


def session_action_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Common combinations of logged actions and how often they end in a booking."""
    return action_combinations(read_table(spark, root, "signups"), read_table(spark, root, "web_sessions"))


BOOKING_POPULATION_SHIFT_SQL = f"""
WITH c AS (
    SELECT s.* REPLACE (clean.gender AS gender, clean.language AS language), age_group,
           id IN (SELECT user_id FROM web_sessions WHERE user_id IS NOT NULL) AS has_sessions
    FROM signups s JOIN ({SIGNUP_CLEANING_SQL}) clean USING (id)
), v AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, country_destination IS NOT NULL AS known FROM c" for c in COMPARED)}
), n AS (
    SELECT feature, value, count(*) FILTER (known) AS k, count(*) FILTER (NOT known) AS s FROM v GROUP BY ALL
), t AS (SELECT *, sum(k) OVER f AS ks, sum(s) OVER f AS ss FROM n WINDOW f AS (PARTITION BY feature))
SELECT feature, CASE WHEN any_value(ks) > 0 THEN coalesce(sum(s) FILTER (k = 0), 0) / any_value(ss) END AS unseen_share,
       sum(abs(k / ks - s / ss)) / 2 AS shift FROM t GROUP BY feature
"""

SESSION_ACTION_COMBINATIONS_SQL = """
WITH t AS (
    SELECT DISTINCT id, action, country_destination <> 'NDF' AS booked FROM signups JOIN web_sessions ON user_id = id
    WHERE country_destination IS NOT NULL AND action IS NOT NULL
), total AS (SELECT count(*) AS n, count(*) FILTER (booked) AS b FROM (SELECT DISTINCT id, booked FROM t)), c AS (
    SELECT [action] AS actions, booked FROM t
    UNION ALL SELECT [x.action, y.action], x.booked FROM t x JOIN t y ON x.id = y.id AND x.action < y.action
    UNION ALL SELECT [x.action, y.action, z.action], x.booked
    FROM t x JOIN t y ON x.id = y.id AND x.action < y.action JOIN t z ON x.id = z.id AND y.action < z.action
), g AS (SELECT actions, count(*) AS accounts, count(*) FILTER (booked) AS booked FROM c GROUP BY actions)
SELECT g.*, CASE WHEN b > 0 THEN g.booked / accounts / (b / n) END AS lift FROM g, total WHERE accounts * 20 >= n
"""
