"""Seasonal forecasts of weekly gas prices: a grid of models, a test against
weeks that were hidden from them, and the value of contracts under them.

A series of weekly means is small, so one row carries it whole; every row and
model order is a piece of work of its own, dealt evenly over the cluster.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sarima import Order, fit_sarima
from quarry.plans.gas import SEASON, forecast_scenarios, value_capped_contracts, weekly
from quarry.sources.reports import save_figures
from quarry.sources.tables import materialize, read_table

AHEAD = 25
#: Orders that a few years of weeks can tell apart.
SMALL_ORDERS = [Order(*o) for o in product((0, 1), repeat=4)]
ALL_ORDERS = [Order(*o) for o in product(range(4), repeat=4)]
_ORDER = ["p", "q", "seasonal_p", "seasonal_q"]


def weekly_series(weeks: DataFrame) -> DataFrame:
    """One row per series: its weekly means in order, from its first known one
    to its last, empty weeks in between filled linearly, and the last week."""
    known = weeks.where("ttf_mean IS NOT NULL").groupBy("series_id").agg(
        F.array_sort(F.collect_list(F.struct("week", "ttf_mean"))).alias("known"))
    return known.select("series_id", F.element_at("known.week", -1).alias("last_week"),
                        F.transform("known.week", lambda w: F.floor(F.date_diff(w, F.col("known.week")[0]) / 7)).alias("at"), F.col("known.ttf_mean").alias("means"))


def forecast_grid(series: DataFrame, orders: list[Order], ahead: int = AHEAD) -> DataFrame:
    """One row per series and order that its length allows: AIC, coefficients,
    and the values (``week``, ``value``, ``is_forecast``): one step ahead over
    the known weeks, then ``ahead`` weeks beyond the last."""
    grid = F.array(*[F.array(*map(F.lit, o)) for o in orders])
    work = series.select("*", F.explode(grid).alias("order")).repartition(F.col("series_id"), F.col("order"))
    kinds = pa.schema([("series_id", pa.string()), *[(o, pa.int32()) for o in _ORDER], ("aic", pa.float64()), ("coefficients", pa.list_(pa.float64())),
                       ("weeks", pa.list_(pa.struct([("week", pa.date32()), ("value", pa.float64()), ("is_forecast", pa.bool_())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                y = np.interp(np.arange(row["at"][-1] + 1), row["at"], row["means"])
                fit = fit_sarima(y, Order(*row["order"]), SEASON, ahead)
                if fit is None:
                    continue
                values = [*fit.fitted[SEASON + 1:].tolist(), *fit.forecast.tolist()]
                first = SEASON + 2 - len(y)
                weeks = [{"week": row["last_week"] + datetime.timedelta(weeks=first + i), "value": v, "is_forecast": first + i > 0} for i, v in enumerate(values)]
                found.append({"series_id": row["series_id"], **dict(zip(_ORDER, row["order"])), "aic": fit.aic, "coefficients": fit.coefficients, "weeks": weeks})
            yield pa.RecordBatch.from_pylist(found, kinds)

    return work.mapInArrow(run, "series_id string, p int, q int, seasonal_p int, seasonal_q int, aic double, coefficients array<double>, weeks array<struct<week: date, value: double, is_forecast: boolean>>")


def gas_sarima_grid(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal ARIMA fits of every order up to 3 that a series is long enough
    for: fitted weekly means and forecasts for the next 25 weeks."""
    series = weekly_series(weekly(read_table(spark, root, "gas_prices")))
    return forecast_grid(series, ALL_ORDERS).select("series_id", *_ORDER, "aic", "coefficients", F.explode("weeks").alias("w")).select(
        "series_id", *_ORDER, "aic", "coefficients", "w.*")


def backtest(prices: DataFrame, hidden: int = AHEAD) -> DataFrame:
    """Forecast and constant forecast of each series' last ``hidden`` weeks,
    beside the real means. Repairs and models see earlier quotes only. Series
    too short for a yearly model get the constant as forecast."""
    weeks = materialize(weekly(prices), "gas-weeks")
    ends = weeks.groupBy("series_id").agg(F.max("week").alias("last"), F.count("*").alias("n")).where(F.col("n") > hidden)
    cut = ends.select("series_id", F.date_sub("last", 7 * hidden).alias("cut"))
    # forecasts of the test run to the end of the hidden weeks, however long before them the quotes end
    earlier = prices.join(cut, "series_id").where(F.col("date") <= F.col("cut"))
    series = materialize(weekly_series(weekly(earlier.drop("cut"))), "gas-known-weeks")
    gap = series.join(cut, "series_id").agg(F.max(F.date_diff("cut", "last_week"))).first()[0] or 0
    fits = forecast_grid(series, SMALL_ORDERS, hidden + gap // 7)
    best = fits.groupBy("series_id").agg(F.min_by("weeks", F.struct("aic", *_ORDER)).alias("weeks"))
    forecasts = best.select("series_id", F.explode("weeks").alias("w")).where("w.is_forecast").select("series_id", "w.week", F.col("w.value").alias("forecast"))
    known = series.select("series_id", F.element_at("means", -1).alias("naive"))
    rows = weeks.join(cut, "series_id").where(F.col("week") > F.col("cut")).join(known, "series_id", "left").join(forecasts, ["series_id", "week"], "left")
    return rows.select("series_id", "week", F.floor(F.date_diff("week", "cut") / 7).cast("int").alias("horizon"),
                       F.col("ttf_mean").alias("actual"), F.coalesce("forecast", "naive").alias("forecast"), "naive")


def gas_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The last 25 weeks of every series as forecast from the weeks before.
    R2, MSE and RMSE of the forecasts are saved as a report."""
    rows = materialize(backtest(read_table(spark, root, "gas_prices")), "gas-backtest")
    error = F.col("actual") - F.col("forecast")
    m = rows.where("actual IS NOT NULL AND forecast IS NOT NULL").agg(F.avg(error * error).alias("mse"), F.var_pop("actual").alias("spread")).first()
    figures = {"mse": m["mse"], "rmse": m["mse"] and m["mse"] ** 0.5, "r2": 1 - m["mse"] / m["spread"] if m["spread"] else None}
    save_figures(spark, "gas-forecast-backtest", figures)
    return rows


def gas_forecast_contract_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Days, total and mean daily profit of every capped contract if prices go
    on as the mean, the lowest or the highest of the models' forecasts."""
    weeks = materialize(weekly(read_table(spark, root, "gas_prices")), "gas-weeks")
    fits = forecast_grid(weekly_series(weeks), SMALL_ORDERS)
    paths = fits.select("series_id", F.concat_ws("-", *_ORDER).alias("order"), F.explode("weeks").alias("w")).where("w.is_forecast").select("series_id", "order", "w.week", "w.value")
    order = F.conv(F.regexp_replace("order", "-", ""), 2, 10).cast("int")
    paths = materialize(forecast_scenarios(paths.withColumn("path", order), ["series_id"], "week", "path", "value"), "gas-scenarios")
    contracts, known = read_table(spark, root, "capped_contracts"), weeks.select("series_id", "week", "ttf_mean")
    valued = None
    for scenario in ("mean", "low", "high"):
        future = paths.join(known.select("series_id", "week"), ["series_id", "week"], "left_anti")
        own = value_capped_contracts(contracts, known.unionByName(future.select("series_id", "week", F.col(scenario).alias("ttf_mean"))))
        own = own.select("contract_id", F.lit(scenario).alias("scenario"), "days", "total_profit", "mean_profit")
        valued = own if valued is None else valued.unionByName(own)
    return valued
