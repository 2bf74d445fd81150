"""Named queries. Each takes a SparkSession and the input data directory and returns a DataFrame.

Queries that write data also take a storage root, which defaults to a new scratch directory. Each ``<topic>_sql``
module reimplements the queries in ``<topic>`` in DuckDB SQL, as an independent check on their results.
"""
