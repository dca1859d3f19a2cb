"""Ready-made jobs over line tables, grouped by record family.

Each module holds DataFrame-level functions (lines in, result out), query
functions of ``(spark, tables_dir)`` that read the family's line table from a
folder of Parquet tables, file-to-file jobs that read text and write sorted
reports, and reference SQL (DuckDB dialect) used by the tests.
"""
