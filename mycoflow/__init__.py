"""mycoflow: Spark jobs for a mushroom catalogue and the recommendation service around it.

The package is organised by layer:

* ``functions``  - Column-level helpers (code dictionaries, JSON field access, ids, dates,
  the recommendation state machine).
* ``sources``    - explicit table schemas, readers and writers (Parquet, JDBC, catalog tables).
* ``operators``  - DataFrame-to-DataFrame transformations: cleaning, request decoding,
  constraint checks, bulk inserts and deletes, command replay, analytics.
* ``plans``      - the named jobs: each takes ``(spark, data_dir)``, reads the tables it needs
  from ``data_dir`` and returns a DataFrame.
* ``streaming``  - Structured Streaming versions of the request-applying jobs.
"""

__version__ = "0.1.0"
