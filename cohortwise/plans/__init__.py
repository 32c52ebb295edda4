"""Predefined queries over a warehouse directory, each a function of ``(spark, data_dir)``.

Queries that also write files take an optional ``output`` directory, which defaults to a new
directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules provide a DuckDB SQL reference implementation of every exact query, under its
name in uppercase. They share no code with the Spark versions, and the tests compare the two.
"""
