"""The analyses: one function per report, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Functions whose result can be stated exactly in SQL have that SQL beside them
as a module constant (``*_SQL``), written against the same table names; the
test suite runs it in DuckDB and compares.
"""
