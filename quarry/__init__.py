"""quarry: Spark-native analytics for tabular, sensor and time-series case studies.

The package is organised by layer:

* ``sources``   -- readers and writers (Parquet tables, CSV, array shards, track text).
* ``functions`` -- column expressions (cleaning, parsing, calendar parts, statistics).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks (profiling,
  windows, least squares, metrics, densities, models).
* ``plans``     -- the domain jobs, one function ``job(spark, root)`` per result.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
