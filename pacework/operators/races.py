"""Fastest times over race distances, compared with the device's predictions."""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacework.functions.sports import sport_of

# Biometric metric of each race's prediction, and the race's length in centimetres.
RACES = {"race_5k_s": 500_000, "race_10k_s": 1_000_000, "race_half_s": 2_109_750, "race_marathon_s": 4_219_500}


def shortest_time(ms: np.ndarray, cm: np.ndarray, length: int) -> int | None:
    """Least time between two samples, in time order, whose distance grows by ``length`` or more."""
    if (np.diff(cm) >= 0).all():
        start = np.searchsorted(cm, cm - length, side="right") - 1
        return int((ms - ms[start])[start >= 0].min()) if (start >= 0).any() else None
    # The distance falls somewhere.  Of the starts still open, a later one with less distance beats those before it.
    best, starts = None, deque()
    for time, at in zip(ms.tolist(), cm.tolist(), strict=True):
        while starts and at - starts[0][1] >= length:
            took = time - starts.popleft()[0]
            best = took if best is None else min(best, took)
        while starts and starts[-1][1] >= at:
            starts.pop()
        starts.append((time, at))
    return best


def _fastest(samples: pd.DataFrame) -> pd.DataFrame:
    samples = samples.sort_values(["ms", "cm"])
    ms, cm = samples["ms"].to_numpy(), samples["cm"].to_numpy()
    found = [(samples["activity_id"].iloc[0], race, shortest_time(ms, cm, length)) for race, length in RACES.items()]
    return pd.DataFrame([f for f in found if f[2] is not None], columns=["activity_id", "race", "ms"])


def race_prediction_check(activities: DataFrame, samples: DataFrame, biometrics: DataFrame) -> DataFrame:
    """Each athlete's fastest time over four race distances beside the latest prediction.

    Times come from the stored samples of runs, without interpolation, and
    samples without a distance are skipped.  One activity's samples go to one
    task.  ``gap_pct`` is how much slower than predicted the athlete was.
    """
    runs = activities.filter(sport_of("type_key") == "run").select("activity_id", "athlete_id")
    sound = (F.abs("distance_m") < 1e13) & (F.abs("elapsed_s") < 1e13)  # also leaves out NaN and null
    points = samples.filter(sound).select("activity_id", F.round(F.col("elapsed_s") * 1000).cast("long").alias("ms"),
                                          F.round(F.col("distance_m") * 100).cast("long").alias("cm"))
    times = points.join(runs, "activity_id", "left_semi").groupBy("activity_id").applyInPandas(_fastest, "activity_id long, race string, ms long")
    best = times.join(runs, "activity_id").groupBy("athlete_id", "race").agg(F.min(F.struct("ms", "activity_id")).alias("best"))
    predicted = biometrics.filter(F.col("metric").isin(*RACES)).groupBy("athlete_id", F.col("metric").alias("race")).agg(
        F.max_by("value", "calendar_date").alias("predicted_s"))
    best_s = F.col("best.ms") / 1000
    gap = F.when(F.col("predicted_s") != 0, (best_s - F.col("predicted_s")) / F.col("predicted_s") * 100)
    return best.join(predicted, ["athlete_id", "race"], "full").select(
        "athlete_id", "race", best_s.alias("best_s"), F.col("best.activity_id").alias("best_activity_id"), "predicted_s", gap.alias("gap_pct"))
