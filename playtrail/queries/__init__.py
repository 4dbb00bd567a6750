"""Built-in queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

The input tables are never modified. Queries that write use a new scratch store under
``spark.checkpoint.dir``; for a persistent store, call the jobs in ``playtrail.plans`` instead.
"""
