"""Predefined queries over a data directory (see ``sources.tables``). Each takes ``(spark, data_dir)``.

Where a result can be expressed in SQL, a constant next to the query holds a DuckDB reference implementation, written
for clarity rather than scale. The tests validate each query against its reference.

Queries that write output use a new scratch directory. To keep the output, call the underlying job with a path.
"""
