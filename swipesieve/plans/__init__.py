"""Built-in jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that persist tables accept a ``workspace`` to write them to, and by default create a new one in the
cluster's shared folder. Each module has a companion ``<module>_sql`` with equivalent DuckDB reference queries.
"""
