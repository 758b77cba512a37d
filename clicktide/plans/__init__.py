"""Named queries of the form ``query(spark, data_dir)`` over a directory of Parquet tables.

The ``*_SQL`` constant next to a query is its equivalent in DuckDB SQL. For approximate queries, an
``EXACT_*`` constant computes the exact values being estimated. The tests compare the two results.
"""
