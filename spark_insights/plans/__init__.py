"""Query plans: each public function takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the input tables as ``<name>.parquet``.
Constants ending in ``_SQL`` state the same result in plain SQL over views
named like the tables; the test-suite runs them in DuckDB as an independent
check of the Spark plan.
"""
