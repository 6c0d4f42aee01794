"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of the standard tables.

Queries that write tables use a scratch directory; the equivalent jobs in ``rainlane.plans`` take
an output path. The ``*_sql`` modules hold the DuckDB reference SQL that the tests compare against.
"""
