"""The jobs. Each module holds pure DataFrame functions, a ``*_job(spark, source_dir)``
wrapper that reads a landing folder, and, where SQL can state the result, an equivalent
DuckDB query used by the tests."""
