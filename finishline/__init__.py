"""finishline: running-race results analytics on Apache Spark.

The package turns stored result pages into typed tables of events, races and
results, cleans them (name merges, gender filling, implausible rows and races)
and computes personal bests, leaderboards, percentiles, runner profiles and
predicted finish times.  Every job is a function from DataFrames to DataFrames;
``finishline.jobs`` wraps each one as ``job(spark, root)`` over a folder of
Parquet tables.
"""

__all__ = ["config"]
