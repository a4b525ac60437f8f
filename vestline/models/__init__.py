"""Models trained on the tables. Spark aggregates the data, and solvers run only on small summaries."""
