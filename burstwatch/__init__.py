"""burstwatch: find bursts of activity in JSON audit logs with Spark.

Raw audit records are parsed inside the JVM, counted per source address in
time windows, scored against a threshold and published as anomaly records that
land in a table keyed by ``(id, timestamp)``. The same DataFrame functions run
over stored tables (batch) and inside Structured Streaming queries.
"""

__version__ = "0.1.0"
