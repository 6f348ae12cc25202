"""tarmac: flight punctuality analytics on Apache Spark.

Load and clean an on-time feed, measure delays and cancellations by carrier,
airport, route and month, rank the best and worst of each, produce
report-ready tables, follow the live status stream, and generate repeatable
synthetic flights, all as DataFrame functions built from Spark's own
expressions.
"""

__version__ = "0.1.0"
