"""Operators that turn raw text, pages and conversations into training data.

Each module holds one operator with its general interface, and a ``*_job(spark,
tables_dir)`` function that applies it to a whole table. Nothing else in the
library imports this package.
"""
