"""tripwise: ride-hailing trip metrics on Apache Spark.

Decodes and validates trip events, enriches them with driver attributes, computes trip
count, average duration, total distance and revenue per driver, passenger, vehicle type
and start zone over tumbling windows, and folds those windows into lifetime totals and an
expiring serving table. Every job is a DataFrame plan that runs the same way on a batch
table and, where it makes sense, on a Structured Streaming source.
"""

__version__ = "0.1.0"
