"""Reading and writing tables: parquet folders, catalog tables, views and
delimited text."""
