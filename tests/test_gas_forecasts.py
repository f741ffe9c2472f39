"""Seasonal forecasts: coefficients of simulated series, hidden weeks, and
contracts valued under forecasts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.sarima import Order, fit_sarima
from quarry.plans import gas_forecasts as G


def _simulated(n, season, ar, ma, sma, seed=0):
    """A made-up series of a known model: n values after both differences are undone."""
    e, w = np.random.default_rng(seed).normal(0, 0.02, n), np.zeros(n)
    for t in range(n):
        past = lambda x, lag: x[t - lag] if t >= lag else 0.0
        w[t] = ar * past(w, 1) + e[t] + ma * past(e, 1) + sma * past(e, season) + ma * sma * past(e, season + 1)
    z = np.zeros(n + season + 1)
    for t in range(n):
        z[t + season + 1] = z[t + season] + z[t + 1] - z[t] + w[t]
    return np.exp(z + 3), w, e


def test_simulated_series_gives_its_coefficients_back():
    y, w, e = _simulated(3000, 12, 0.5, 0.3, -0.6)
    fit = fit_sarima(y, Order(1, 1, 0, 1), season=12, ahead=5)
    assert fit.coefficients == pytest.approx([0.5, 0.3, -0.6], abs=0.06)
    one = fit_sarima(y[:-1], Order(1, 1, 0, 1), season=12, ahead=1).forecast[0]
    assert np.log(y[-1] / one) == pytest.approx(e[-1], abs=0.01)  # what is left is the newest error
    assert np.nanstd(np.log(y / fit.fitted)) == pytest.approx(0.02, rel=0.05)
    assert fit_sarima(y[:20], Order(0, 0, 0, 1), season=12) is None


def test_forecasts_never_see_hidden_quotes(spark):
    prices = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "gas_prices.parquet"))
    found = G.backtest(prices).toPandas().set_index(["series_id", "week"]).sort_index()
    assert found.index.is_unique and (found.groupby("series_id").horizon.apply(list).map(lambda h: h == list(range(1, 26)))).all()
    assert (found.forecast.isna() == found.naive.isna()).all()
    known = found.dropna(subset=["actual"])
    error = {c: ((known[c] - known.actual).abs() / known.actual).mean() for c in ("forecast", "naive")}
    assert found.index.get_level_values(0).nunique() >= 20 and error["forecast"] < error["naive"]
    last = prices.groupBy("series_id").agg(F.max("date").alias("last"))
    late = F.col("date") > F.date_sub("last", 7 * 24 + 3)
    changed = prices.join(last, "series_id").withColumn("TTF", F.when(late, F.when(F.dayofmonth("date") % 3 == 0, 0.0).otherwise(F.col("TTF") * 3)).otherwise(F.col("TTF"))).drop("last")
    again = G.backtest(changed).toPandas().set_index(["series_id", "week"]).sort_index()
    assert np.allclose(again.forecast, found.forecast, equal_nan=True) and not np.allclose(again.actual, found.actual, equal_nan=True)


def test_contracts_are_valued_under_each_forecast(spark, sf001):
    valued = G.gas_forecast_contract_valuation(spark, sf001).toPandas()
    contracts = spark.read.parquet(f"{sf001}/capped_contracts.parquet").count()
    assert len(valued) == 3 * contracts and set(valued.scenario) == {"mean", "low", "high"}
    by = valued.groupby("scenario").total_profit.sum()
    assert by["low"] <= by["mean"] <= by["high"]


def test_grid_covers_known_and_coming_weeks(spark, sf001):
    series = G.weekly_series(G.weekly(spark.read.parquet(f"{sf001}/gas_prices.parquet"))).limit(1)
    rows = G.forecast_grid(series, G.SMALL_ORDERS).select("series_id", "p", F.explode("weeks").alias("w")).select("*", "w.*").toPandas()
    last = series.first().last_week
    assert rows.is_forecast.sum() == 16 * 25 and ((rows.week > last) == rows.is_forecast).all()
