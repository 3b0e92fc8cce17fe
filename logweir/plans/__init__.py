"""Built-in queries. Each takes a SparkSession and a directory of input tables, runs a job with its default settings,
and returns the result.

Jobs that write output get a new directory under ``spark.checkpoint.dir``. Streaming jobs replay the stored table in
arrival order and are stopped and resumed during the replay. Each ``*_sql`` module defines the expected results of the
corresponding query module in DuckDB SQL; the tests compare the two.
"""
