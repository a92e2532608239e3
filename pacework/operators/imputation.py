"""Training-load imputation: per-sport least squares on duration and hard-zone time.

The normal equations are sums over activities, so Spark aggregates them
map-side in one pass however many activities a sport has; only the 3 x 3
system per sport reaches Python, where numpy solves it with the
pseudo-inverse (the minimum-norm solution when the system is singular).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacework.functions.sports import sport_of

MIN_TRAIN_ROWS = 3
_FEATURES = ("one", "dur", "hard")


def training_load_imputation(activities: DataFrame) -> DataFrame:
    """Estimate missing training load from duration and zone 4-5 seconds, per sport."""
    a = activities.select(
        "activity_id", "athlete_id", sport_of("type_key").alias("sport"), "training_load",
        F.col("duration_s").alias("dur"),
        (F.coalesce("hr_z4_s", F.lit(0.0)) + F.coalesce("hr_z5_s", F.lit(0.0))).alias("hard"),
    ).withColumn("one", F.lit(1.0))
    train = a.filter(F.col("training_load").isNotNull() & F.col("dur").isNotNull())
    pairs = [(x, y) for i, x in enumerate(_FEATURES) for y in _FEATURES[i:]]
    sums = train.groupBy("sport").agg(
        F.count("*").alias("n_train"),
        *[F.sum(F.col(x) * F.col(y)).alias(f"s_{x}_{y}") for x, y in pairs],
        *[F.sum(F.col(x) * F.col("training_load")).alias(f"t_{x}") for x in _FEATURES],
    )
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        # Defined here so the worker receives it by value with the job.
        out = []
        for _, r in pdf.iterrows():
            xtx = np.array([[r[f"s_{a}_{b}"] if f"s_{a}_{b}" in r.index else r[f"s_{b}_{a}"] for b in _FEATURES]
                            for a in _FEATURES], dtype=float)
            xty = np.array([r[f"t_{a}"] for a in _FEATURES], dtype=float)
            beta = np.linalg.pinv(xtx) @ xty
            out.append((r["sport"], float(beta[0]), float(beta[1]), float(beta[2])))
        return pd.DataFrame(out, columns=["sport", "b0", "b1", "b2"])

    coef = sums.filter(F.col("n_train") >= MIN_TRAIN_ROWS).groupBy("sport").applyInPandas(
        solve, "sport string, b0 double, b1 double, b2 double")
    todo = a.filter(F.col("training_load").isNull() & F.col("dur").isNotNull())
    j = todo.join(sums.select("sport", "n_train"), "sport", "left").join(coef, "sport", "left")
    est = F.col("b0") + F.col("b1") * F.col("dur") + F.col("b2") * F.col("hard")
    return j.select("activity_id", "athlete_id", "sport", est.alias("estimated_load"),
                    F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"))
