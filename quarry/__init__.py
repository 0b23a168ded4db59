"""quarry: delimited-text ingestion, flight-delay statistics, text statistics,
trending hashtags and linear models, written as Spark DataFrame and Structured
Streaming jobs.

Every transform takes and returns DataFrames and stays lazy; jobs that must
write (typed tables, quarantines, exports, stream state) write under a folder
given by the caller or under the session's ``spark.checkpoint.dir``.
``python -m quarry`` runs the jobs and feeds from the command line
(``quarry.cli``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
