"""Jobs composed from sources, functions and operators.

Each module has DataFrame-to-DataFrame transforms (lazy, no actions) and, for
every job, a ``*_job(spark, folder)`` entry point that reads the tables it
needs from ``folder`` and returns the job's result as a DataFrame: flight
delays (``flights``), rates straight from raw extracts (``extracts``), loads
(``loads``), menu statistics (``menu``), people and names (``people``), text
statistics (``text``), hashtags (``trends``) and linear models (``models``).
The streaming forms live in ``quarry.streaming``.
"""
