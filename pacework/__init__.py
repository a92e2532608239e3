"""pacework: endurance-training and wellness analytics on Spark.

Landed wearable JSON payloads become typed tables (activities, samples, laps,
swim intervals, daily wellness, device training status, readiness,
biometrics, heart-rate zones).  Reports over those tables -- rolling
training load, weekly intensity, sport trends, power-duration curves,
aerobic decoupling, recovery labels and raw exports -- are DataFrame
operators keyed by ``athlete_id`` so one job serves every athlete at once.

Sub-packages:

* ``functions`` -- column expressions shared by all jobs (rounding, sports,
  JSON checks, time parsing, labels).
* ``sources``   -- table readers, the landing envelope and the raw archive.
* ``operators`` -- DataFrame -> DataFrame transformations.
* ``plans``     -- runnable jobs: read tables, apply operators, write results.
* ``streaming`` -- Structured Streaming variants of the ingest jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
