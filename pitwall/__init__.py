"""pitwall: motor-race timing analytics on Spark.

Timing sheets (layout-preserving text of the official PDFs) are turned into
typed, validated Parquet tables of laps, results, grids, pit stops, sectors
and speeds; every analysis runs over all races at once as plain
DataFrame -> DataFrame functions built on Spark's own expressions.

Durations are carried as exact integer milliseconds (``*_ms`` columns) and
converted to seconds, day fractions or ``hh:mm:ss.fff`` text only in the
last projection.
"""

__version__ = "0.1.0"
