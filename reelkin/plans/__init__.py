"""Predefined jobs composed from the operators.

Each job takes a SparkSession and the input table directory, and returns its result. Jobs that write
tables accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql.py`` with equivalent brute-force DuckDB queries,
which the tests use as reference implementations.
"""
