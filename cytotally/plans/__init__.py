"""Batch queries and jobs.

Each takes a SparkSession and a data directory and returns a DataFrame. Jobs also publish datasets to ``output_dir``,
or to scratch space if it is omitted. The ``*_sql`` modules hold equivalent reference SQL for the tests.
"""
