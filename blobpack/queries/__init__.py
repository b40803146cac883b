"""Jobs with default parameters, exposed as functions of a Spark session and a table folder.

``sf_dir`` contains the Parquet tables defined in ``blobpack.sources.tables``. Queries that write
output use a new folder under ``spark.checkpoint.dir``. Where a query can be expressed in DuckDB,
the reference SQL is defined next to it, and the tests compare the two results.
"""
