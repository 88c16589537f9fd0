"""Trip analytics and trip-duration modelling on Apache Spark.

The package lands raw yellow-taxi trip records in bronze and silver Parquet
layers, profiles and aggregates them, trains and evaluates random-forest
duration models with MLlib, and scores trip and pre-trip requests in batch or
with Structured Streaming.  Every operator is a DataFrame-to-DataFrame
function built from Spark SQL expressions, so Catalyst can prune, push down
and fuse the work.
"""

__version__ = "0.1.0"
