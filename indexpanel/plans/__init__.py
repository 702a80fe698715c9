"""Batch jobs.

Every job is called as ``job(spark, data_dir)`` and returns a DataFrame. Years and quarters are keyword arguments. Jobs
that write output also accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the matching job module; the tests compare the two.
"""
