"""Named end-to-end queries over a folder of ``<table>.parquet`` files.

Every query is a function ``(spark, tables_dir) -> DataFrame`` that reads
the tables it needs and applies the operators. Where the result can be
stated in plain SQL, the module also carries that statement (a constant
ending in ``_SQL``) written for DuckDB over views named after the tables;
the test suite checks the Spark query against it.
"""
