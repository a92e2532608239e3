"""Worked cases for the rules where a misreading would be easy to share with an oracle."""

import datetime as dt
import json

from pacework.operators import signals
from pacework.functions.rounding import round_half_even

SAMPLE_SCHEMA = ("activity_id long, athlete_id long, elapsed_s double, hr double, speed_ms double, "
                 "gas_ms double, power_w double")


def _samples(spark, rows):
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (81.25,), (0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2).alias("a")).collect()]
    assert got == [2.67, 81.25, 0.12, None]
    got1 = [r[0] for r in df.select(round_half_even("x", 1)).collect()]
    assert got1[1] == 81.2


def test_decoupling_examples(spark):
    rows = [(1, 1, float(t), 140.0 if t <= 600 else 150.0, 3.0, None, None) for t in range(0, 1201, 10)]
    out = signals.aerobic_decoupling(_samples(spark, rows)).collect()
    assert out[0]["aerobic_decoupling_pct"] == 6.67
    zero_gas = [(1, 1, t, h, s, 0.0, p) for (_, _, t, h, s, _, p) in rows]
    assert signals.aerobic_decoupling(_samples(spark, zero_gas)).collect()[0][2] == 6.67
    short = [r for r in rows if r[2] <= 1190]
    assert signals.aerobic_decoupling(_samples(spark, short)).collect()[0][2] is None


def _curve(spark, rows):
    out = signals.power_curve(_samples(spark, rows)).collect()
    return {r["duration_s"]: r["max_avg_power_w"] for r in out}


def test_power_curve_constant_block(spark):
    rows = [(7, 1, float(t), None, None, None, 300.0 if 10 <= t <= 14 else 100.0) for t in range(60)]
    assert _curve(spark, rows) == {5: 300.0, 15: 166.7, 30: 133.3, 60: 116.7}


def test_power_curve_leading_seconds_take_lowest_first_value(spark):
    rows = [(8, 1, 10.2, None, None, None, 200.0), (8, 1, 10.7, None, None, None, 100.0)]
    rows += [(8, 1, float(t), None, None, None, 50.0) for t in range(11, 39)]
    c = _curve(spark, rows)
    assert c[5] == 120.0 and c[15] == 93.3 and c[30] == 71.7
    assert set(c) == {5, 15, 30}


def test_power_curve_needs_thirty_samples(spark):
    rows = [(9, 1, float(t), None, None, None, 100.0) for t in range(29)]
    assert _curve(spark, rows) == {}


def test_power_curve_long_gap_is_held(spark):
    # A corrupt elapsed value far past the end extends the grid, holding the last value.
    rows = [(10, 1, float(t), None, None, None, 200.0 if t < 20 else 100.0) for t in range(40)]
    rows.append((10, 1, 86_400.0, None, None, None, 50.0))
    c = _curve(spark, rows)
    assert c[3600] == 100.6 and c[5] == 200.0 and c[60] == round((20 * 200 + 40 * 100) / 60, 1)


def test_power_curve_windows_at_the_ends_of_the_grid(spark):
    early = [(1, 1, float(t), None, None, None, 200.0 if t == 10 else 100.0) for t in range(10, 40)]
    late = [(2, 1, float(t), None, None, None, 100.0 if t < 20 else 300.0) for t in range(10, 40)]
    out = signals.power_curve(_samples(spark, early + late), (12, 35)).collect()
    got = {(r["activity_id"], r["duration_s"]): r["max_avg_power_w"] for r in out}
    # Seconds 0-11 and 0-34 of the first, 28-39 and 5-39 of the second.
    assert got == {(1, 12): 191.7, (1, 35): 131.4, (2, 12): 300.0, (2, 35): 214.3}


def test_power_curve_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    t, rows = 0.0, []
    for _ in range(400):
        t += rnd.choice([0.7, 1.0, 1.3, 2.6, 3.3])
        rows.append((11, 1, round(t, 3), None, None, None, float(rnd.randint(0, 400))))
    # Brute force on the explicit grid.
    per = {}
    for _, _, e, _, _, _, p in rows:
        s = int(e // 1)
        per.setdefault(s, []).append(p)
    last = max(per)
    first = min(per)
    grid, cur = [], min(per[first])
    for s in range(last + 1):
        if s in per:
            cur = max(per[s])
        grid.append(cur)
    want = {}
    for d in signals.CURVE_DURATIONS:
        if d <= len(grid):
            best = max(sum(grid[i:i + d]) for i in range(len(grid) - d + 1)) / d
            want[d] = float(f"{best:.1f}")
    assert _curve(spark, rows) == want


def _details_payload(descriptors, metrics):
    return json.dumps({"metricDescriptors": [{"key": k, "metricsIndex": i} for k, i in descriptors],
                       "activityDetailMetrics": [{"metrics": m} for m in metrics]})


ENV = ("athlete_id long, source string, entity_key string, ref_date date, fetched_at timestamp_ntz, "
       "seq long, payload string, error string")


def _env(spark, rows):
    return spark.createDataFrame(rows, ENV)
