"""What-if runs for replenishment: past demand replayed under the reorder rule."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.functions.shipping import ship_with_udfs

ship_with_udfs(__name__)

RESULT = ("product_id BIGINT, safety_pct INT, days BIGINT, units_wanted BIGINT, units_lost BIGINT, short_days BIGINT, "
          "mean_stock DOUBLE")
WEEK = 7


def replay(demand: np.ndarray, lead_days: int, safety_pct: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units lost, days short and summed stock for each safety factor, from the eighth day on.

    The need is the safety factor times the lead time's demand at the last week's mean, rounded
    up. What is missing to it, on hand and on order, is ordered at the end of each day.
    """
    week = np.convolve(demand, np.ones(WEEK, "i8"), "valid")  # week[i] ends with day i + 7
    need = -(-safety_pct[:, None] * lead_days * week // (100 * WEEK))
    stock, on_order = need[:, 0].copy(), np.zeros(len(safety_pct), "i8")
    arriving = np.zeros((len(safety_pct), len(demand) + lead_days), "i8")
    lost, short, held = (np.zeros(len(safety_pct), "i8") for _ in range(3))
    for day in range(WEEK, len(demand)):
        stock += arriving[:, day]
        on_order -= arriving[:, day]
        missing = np.maximum(demand[day] - stock, 0)
        stock -= demand[day] - missing
        ordered = np.maximum(need[:, day - WEEK + 1] - stock - on_order, 0)
        arriving[:, day + lead_days] += ordered
        on_order += ordered
        lost, short, held = lost + missing, short + (missing > 0), held + stock
    return lost, short, held


def reorder_simulation(product_days: DataFrame, supply: DataFrame, safety_pct: Sequence[int] = (100, 120, 150)) -> DataFrame:
    """Per product and safety factor: units wanted and lost, days short and mean stock.

    Takes products with a lead time of a day or more and over a week of distinct rows. A
    product's days are one group, so a group is bounded by the calendar.
    """
    factors = np.array(safety_pct, "i8")

    def simulated(days: pd.DataFrame) -> pd.DataFrame:
        demand = days.sort_values(["date", "demand"])["demand"].to_numpy("i8")
        n = len(demand) - WEEK
        if n < 1:
            return pd.DataFrame(columns=["product_id", "safety_pct", "days", "units_wanted", "units_lost", "short_days", "mean_stock"])
        lost, short, held = replay(demand, int(days["lead_time_days"].iloc[0]), factors)
        return pd.DataFrame({"product_id": days["product_id"].iloc[0], "safety_pct": factors, "days": n, "units_wanted": demand[WEEK:].sum(),
                             "units_lost": lost, "short_days": short, "mean_stock": held / n})

    lead = supply.where("lead_time_days >= 1").groupBy("product_id").agg(F.max("lead_time_days").alias("lead_time_days"))
    days = product_days.distinct().select("product_id", "date", "demand").join(lead, "product_id")
    return days.groupBy("product_id").applyInPandas(simulated, RESULT)
