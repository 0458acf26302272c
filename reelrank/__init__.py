"""reelrank: ratings analytics and recommendation on Apache Spark.

The package turns raw movie-rating deliveries into clean, typed tables, splits
them reproducibly, profiles them, fits additive bias models and matrix
factorization, and compares the models by their prediction error.  Every step
is a DataFrame job, so the same code runs on a laptop and on a cluster.

Layout:

- ``sources``    readers for the raw catalog, rating lines and zip deliveries
- ``functions``  column expressions shared by the jobs (parsing, time, binning)
- ``operators``  DataFrame-in, DataFrame-out building blocks (split, bias, ALS)
- ``plans``      the project's named jobs over one input folder
- ``streaming``  Structured Streaming versions of the ingest and tally jobs
"""

__version__ = "0.1.0"
