"""End-to-end jobs.  Each module holds DataFrame-to-DataFrame steps, job
functions of ``(spark, tables_dir)`` that read the raw tables, and DuckDB SQL
constants that state the expected result of a job for testing."""
