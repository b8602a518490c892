"""Predefined queries over a data directory containing the tables defined in `moodmill.sources.tables`.

Every query takes a Spark session and the data directory, and returns a DataFrame. Any output is written to a new
subdirectory of `spark.checkpoint.dir`. The `*_sql` modules provide independent DuckDB SQL reference
implementations for the tests.
"""
