"""Spark jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Most jobs wrap a
DataFrame-to-DataFrame transformation that can be reused on other inputs. Each domain's ``sql``
module contains equivalent DuckDB queries, which the tests use as reference implementations.
"""
