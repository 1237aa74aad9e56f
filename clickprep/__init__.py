"""clickprep: clickstream data quality and feature preparation on Spark.

The package turns delivered e-commerce event files into a cleaned, day-partitioned
event lake and a versioned user dimension, profiles and validates those tables, and
prepares encoded and scaled features plus exploratory statistics for a recommender.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
DataFrame API, so Catalyst can prune columns, push filters to the scan and pick the
join strategy. Subpackages:

* ``functions`` - column expressions (parsing dirty text, normalising, synthetic profiles)
* ``operators`` - filters, funnels, dimensions, profiling, features, statistics
* ``sources``   - readers and writers (raw files, the event lake, user snapshots, sinks)
* ``plans``     - whole jobs composed from the operators
* ``streaming`` - incremental versions of the ingestion jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
