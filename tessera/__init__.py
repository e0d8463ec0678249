"""tessera: split daily market-data archives into clean per-measure time series on Spark.

The package reads raw daily archives (zipped or bare CSV files), decides which
(set, archive type, day) archives are still needed, and turns each accepted
archive into one narrow ``(time, value)`` fragment per configured series at that
series' precision.  Every step is a ``DataFrame -> DataFrame`` function so a
whole corpus of sets and days runs as one distributed job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
