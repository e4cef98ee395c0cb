"""Jobs: each reads a warehouse folder, runs operators and returns (or publishes) tables.

Every job function takes ``(spark, root)`` first, where ``root`` holds the
Parquet tables, followed by keyword parameters with defaults that cover the
whole of the tables (``None`` month selections mean every month).
"""
