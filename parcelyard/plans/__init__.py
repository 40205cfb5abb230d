"""Batch jobs and reports, one package per business area.

Each area has three kinds of function:

- transformations from DataFrames to a DataFrame, which contain the business logic;
- jobs, named ``run_...``, which take run parameters and paths and write their results;
- reports, which take ``(spark, warehouse)`` and return a DataFrame. A report on a job runs it in a scratch folder.

Each area's ``sql`` module reimplements its reports in DuckDB SQL as a reference for the tests.
"""
