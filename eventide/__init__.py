"""eventide: Spark-native analytics for app event data in tables and streams.

Every job is a plain function from DataFrames to DataFrames built on Spark SQL
and Structured Streaming, so Catalyst plans it and the cluster runs it:

* ``sources``   - declared table schemas, text/CSV/JSON/TSV files, topics, JDBC.
* ``functions`` - column expressions: text lengths, array folds and multisets, time keys.
* ``operators`` - aggregations, joins (lookup, as-of, interval, window), ordering,
  sequence windows over arrival order, time windows with lateness, clickstream
  reports, log cleaning, traffic parsing and payment reconciliation.
* ``streaming`` - stream runners, idempotent sinks and keyed-state operators.
* ``plans``     - the named jobs, each a function of ``(spark, folder)`` that reads
  the tables in ``folder`` and returns the result DataFrame.
"""

__version__ = "0.1.0"
