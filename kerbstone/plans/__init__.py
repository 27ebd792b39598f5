"""Batch jobs, grouped by domain.

In each subpackage, the topic modules define DataFrame transformations and `queries` binds them to a data
directory. Where SQL can express a query, a `.sql` file reimplements it for DuckDB as an independent check.
"""
