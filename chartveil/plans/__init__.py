"""Built-in queries over a directory of Parquet tables, with one package per subject area.

Each query is a function ``(spark, data_dir) -> DataFrame`` in its package's ``queries`` module. Queries that write
also accept an ``output_dir``; if it is omitted, the output is private and lasts only as long as the application.
Queries that can be expressed in SQL have a SQL file of the same name alongside them; see
``chartveil.plans.statements``.
"""
