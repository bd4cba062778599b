"""Log-to-metrics on Spark.

Turns edge-cache JSON logs into one-minute count, sum and mean metrics per
tag series, learns lookup tables from the same logs, and publishes labelled
results as time-series points and upserted documents, in batch or with
Structured Streaming.  ``edgetally.plans.jobs`` holds ready-made jobs over a
folder of tables; the operators they are built from live in
``edgetally.operators`` and ``edgetally.functions``.
"""
