"""Built-in jobs and reports over a folder of Parquet tables, each called as ``query(spark, folder)``.

The input folder is never modified. Queries that write start from the folder's warehouse tables and
publish to ``target``, which defaults to a new folder under ``spark.checkpoint.dir``.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query provides a DuckDB
reference implementation. It favours clarity over scalability, and the tests compare the query against it.
"""
