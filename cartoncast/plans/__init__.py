"""Built-in queries: functions that take ``(spark, data_dir)`` and build one DataFrame from the raw tables.

Queries that write tables accept an ``output_dir``; without one, the tables last only until the application exits.
Each query has an equivalent SQL version next to it, which the tests use as a reference.
"""
