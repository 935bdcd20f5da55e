"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``sources.tables`` lists the tables and ``inputs`` loads them as matrices. Queries that also write output take an
``output_path``, which defaults to a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in
SQL, a DuckDB reference query is defined next to the Spark query, and the tests compare the two.
"""
