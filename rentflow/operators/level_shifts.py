"""When a city's rents moved to a new lasting level, and by how much.

Exact weekly medians are found on Spark; a city's series then has one value a week, and is cut into levels in one call.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.functions import city_key
from rentflow.operators.market_trends import priced_upserts, utc_period
from rentflow.operators.ranking import exact_quantiles

# Fewest weeks with prices that make a level.
MIN_WEEKS = 4
# A cut must save this many times the noise, times the logarithm of the length.
PENALTY = 6.0
# Costs that differ by a smaller share count as equal.
_SAME_COST = 1 + 1e-9

LEVEL_SCHEMA = "city STRING, first_week DATE, last_week DATE, n_weeks BIGINT, level_price DOUBLE, change DOUBLE"


def weekly_medians(events: DataFrame) -> DataFrame:
    """Exact median of the finite upsert prices per city key and UTC week (its Monday): ``city, week, median``."""
    ups = priced_upserts(events).where(~F.isnan("price") & (F.abs("price") != float("inf")))
    ups = ups.select(city_key(F.col("city")).alias("city"), utc_period(F.col("event_time"), "week").alias("week"), "price")
    return exact_quantiles(ups.where(F.col("city").isNotNull()), ["city", "week"], "price", {"median": 0.5}).select("city", "week", "median")


def _squared_deviations(values: np.ndarray) -> np.ndarray:
    """``out[i, j]``: squared deviations of ``values[i:j]`` from their mean, updated value by value so that nothing cancels."""
    n = len(values)
    out = np.full((n, n + 1), np.inf)
    mean, total = np.zeros(n), np.zeros(n)
    for j, value in enumerate(values):
        started = slice(0, j + 1)
        off = value - mean[started]
        mean[started] += off / np.arange(j + 1, 0, -1)
        total[started] += off * (value - mean[started])
        out[started, j + 1] = total[started]
    return out


def level_starts(values: np.ndarray, min_length: int = MIN_WEEKS, penalty: float = PENALTY) -> list[int]:
    """First positions of the levels that ``values`` are cut into at the least cost.

    The cost is all squared deviations from the level means, plus ``penalty * v * ln(n)`` per cut, where ``v`` is half the mean
    squared difference of successive values.  Among equal costs the fewest levels win, then the earliest cuts.
    """
    n = len(values)
    if n < 2 * min_length:
        return [0]
    values = values / np.abs(values).max() if np.any(values) else values  # keeps squares of huge prices finite
    values = values - values[0]
    within = _squared_deviations(values)
    for i in range(n):
        within[i, : i + min_length] = np.inf
    per_cut = penalty * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    # rest[k][i]: least squared deviations of values[i:] in k + 1 levels
    rest = [within[:, n]]
    while len(rest) < n // min_length:
        rest.append(np.min(within[:, :n] + rest[-1], axis=1))
    totals = np.array([r[0] + per_cut * cuts for cuts, r in enumerate(rest)])
    allowed = totals.min() * _SAME_COST
    cuts = int(np.argmax(totals <= allowed))
    starts, budget = [0], allowed - per_cut * cuts
    for left in range(cuts - 1, -1, -1):
        i = starts[-1]
        costs = within[i, :n] + rest[left]
        j = int(np.argmax(costs <= max(budget, costs.min())))
        budget -= within[i, j]
        starts.append(j)
    return starts


def city_levels(events: DataFrame, min_weeks: int = MIN_WEEKS, penalty: float = PENALTY) -> DataFrame:
    """Levels of each city's weekly median price, in order, with the change from the city's level before.

    Weeks without prices are skipped.  A series shorter than two levels is one level.
    """

    def levels(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week", ignore_index=True)
        values = weeks["median"].to_numpy()
        starts = level_starts(values, min_weeks, penalty)
        ends = [*starts[1:], len(values)]
        means = pd.Series([values[i:j].mean() for i, j in zip(starts, ends)])
        return pd.DataFrame({
            "city": weeks["city"][0], "first_week": weeks["week"][starts].to_numpy(), "last_week": weeks["week"][[j - 1 for j in ends]].to_numpy(),
            "n_weeks": np.diff([*starts, len(values)]), "level_price": means, "change": means.diff().astype("Float64"),
        })

    return weekly_medians(events).groupBy("city").applyInPandas(levels, LEVEL_SCHEMA)
