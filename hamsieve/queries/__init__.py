"""Predefined jobs that run on a directory of the standard tables.

Every public function takes a SparkSession and that directory and returns a DataFrame. Jobs that
write results also take an output path, which defaults to a new directory in `spark.checkpoint.dir`.

The `*_sql` modules contain reference implementations of the jobs in DuckDB SQL. The tests compare
the results of the two.
"""
