"""Fitting a logistic power curve per generator from its binned output.

The curve is P(v) = capacity / (1 + exp(-k (v - v0))): zero output in calm
air, rising steeply through the working range and levelling off at capacity.
Taking logit(P / capacity) = k (v - v0) makes the fit a weighted straight
line through the bins whose output lies strictly between 2% and 98% of
capacity (bins at the ends carry no slope information).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

CURVE_DDL = (
    "gen_id BIGINT, capacity DOUBLE, v0 DOUBLE, k DOUBLE, n_bins BIGINT, n_readings BIGINT, rmse_mw DOUBLE"
)

# Bins with output outside this share of capacity are left out of the fit.
LOW_SHARE, HIGH_SHARE = 0.02, 0.98


def fit_logistic_curves(bins: DataFrame) -> DataFrame:
    """One fitted curve per generator from (gen_id, n, mean_ws, median_mw, capacity) bins.

    Each group is one generator's bins (a few dozen rows), so the pandas step
    is small per task; v0 and k are NULL when the bins cannot fix a rising curve.
    The fitting function is defined here so that it travels to the Python
    workers by value.
    """
    low, high = LOW_SHARE, HIGH_SHARE

    def _fit_one(bins: pd.DataFrame) -> pd.DataFrame:
        gen_id = int(bins["gen_id"].iloc[0])
        cap = bins["capacity"].iloc[0]
        n_bins = len(bins)
        n_readings = int(bins["n"].sum())
        v0 = k = rmse = np.nan
        if cap is not None and not pd.isna(cap) and cap > 0:
            share = bins["median_mw"].to_numpy(float) / cap
            v = bins["mean_ws"].to_numpy(float)
            w = bins["n"].to_numpy(float)
            mid = (share > low) & (share < high)
            if mid.sum() >= 2 and np.ptp(v[mid]) > 0:
                y = np.log(share[mid] / (1.0 - share[mid]))
                slope, intercept = np.polyfit(v[mid], y, 1, w=np.sqrt(w[mid]))
                if slope > 0:
                    k, v0 = float(slope), float(-intercept / slope)
                    fitted = cap / (1.0 + np.exp(-k * (v - v0)))
                    rmse = float(np.sqrt(np.average((fitted - bins["median_mw"].to_numpy(float)) ** 2, weights=w)))
        return pd.DataFrame(
            [{
                "gen_id": gen_id, "capacity": cap, "v0": v0, "k": k,
                "n_bins": n_bins, "n_readings": n_readings, "rmse_mw": rmse,
            }]
        )

    return bins.select("gen_id", "n", "mean_ws", "median_mw", "capacity").groupBy("gen_id").applyInPandas(
        _fit_one, schema=CURVE_DDL
    )
