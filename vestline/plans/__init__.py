"""Named queries. Each takes a SparkSession and the location of the tables, and returns a DataFrame.

Reports read from a store or a plain directory of Parquet tables. Queries in ``trial_runs`` and
``trial_streams`` require a plain directory: they run a job on a temporary store seeded from its
tables and return the result without modifying the source tables.
"""
