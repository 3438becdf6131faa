"""Predefined queries. Each takes ``(spark, data_dir)``, reads the tables in that directory and returns a DataFrame.

Queries use the default settings. Those that run a job write to a scratch directory and return the written output;
use the functions in ``milepost.jobs`` to publish to a persistent location.
"""
