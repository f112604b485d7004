"""Predefined queries over a directory of landing tables, each a function of ``(spark, landing)``.

Queries that write output use a new scratch directory and return the data read back from it. To keep the
output, call the job in :mod:`ridelake.plans` or :mod:`ridelake.streaming` with your own output path.

Each query module has a companion ``*_sql`` module with equivalent DuckDB SQL, used by the tests.
"""
