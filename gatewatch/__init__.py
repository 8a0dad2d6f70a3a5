"""gatewatch: abuse detection over web and API access logs, built on Spark.

The library turns raw log envelopes into a typed event table, profiles client
IPs over tumbling windows, applies ordered block and alert rules, stores
per-IP feature rows, and screens those features for anomalies with a
Mahalanobis/Chebyshev test and a distributed isolation forest.

Every operator is a plain ``DataFrame -> DataFrame`` function, so batch jobs,
streaming ``foreachBatch`` sinks and tests share one implementation.
"""

__version__ = "0.1.0"
