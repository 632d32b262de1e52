"""shelfwise: book recommendation and catalog analytics on Apache Spark.

The package is a set of functions that take and return Spark DataFrames:

* ``sources``   readers and writers (rating export lines, saved lists, payload
                files, JDBC tables, recommendation sinks).
* ``functions`` column expressions shared by many jobs (text cleaning, JSON
                document shape checks, vector math).
* ``operators`` table operators: rating preparation, matrix factorization,
                top-k ranking, evaluation, serving joins, dimensions, catalog
                enrichment and proxy bookkeeping.
* ``plans``     whole jobs over a folder of tables, one function per job.
* ``streaming`` the incremental forms of catalog enrichment and the fetch-log
                rollup, on Structured Streaming.
"""

__version__ = "0.1.0"
